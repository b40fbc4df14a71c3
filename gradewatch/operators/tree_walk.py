"""Executor-side routines for serializing and traversing a forest's decision trees."""

import pickle
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

INVALID_FOREST_MESSAGE = (
    "the forest is broken: it needs trees whose nodes all lead from a root to a leaf"
)


@dataclass(frozen=True)
class Nodes:
    """Some or all nodes of one tree as arrays, sorted by node ID. Leaves have feature index -1.

    ``child_numbers`` holds the IDs of each node's two children, and ``children`` their indices in
    these arrays, or -1 for a child that is not present.
    """

    numbers: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    child_numbers: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Nodes":
        """Build from columns tree, node, feature, threshold, left child, right child, ``shares``."""
        table = table.sort_by("node_no")
        node_ids, features, thresholds, left, right = (
            c.to_numpy() for c in table.columns[1:6]
        )
        probs = (
            table["shares"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        child_ids = np.column_stack([left, right])
        child_idx = np.minimum(np.searchsorted(node_ids, child_ids), len(node_ids) - 1)
        children = np.where(
            (node_ids[child_idx] == child_ids) & (features >= 0)[:, None], child_idx, -1
        )
        return cls(
            node_ids, features, thresholds, child_ids, children.astype(np.int32), probs
        )

    def is_whole(self) -> bool:
        """Return whether every path from the root ends in a leaf among these nodes.

        This holds if there is one root, all children are present and no node can be reached twice.
        """
        roots = np.flatnonzero(self.numbers == 0)
        child_idx = self.children[self.features >= 0].ravel()
        if len(roots) != 1 or (child_idx < 0).any():
            return False
        return np.bincount(np.concatenate([roots, child_idx])).max() == 1

    def advance(
        self, values: np.ndarray, start_nodes: pa.Array, prob_sums: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Advance rows through one page of a tree, from the node IDs in ``start_nodes``.

        Returns each row's next node ID (null at a leaf) and ``prob_sums`` plus leaf probabilities.
        """
        node_ids = start_nodes.fill_null(0).to_numpy().copy()
        done = start_nodes.is_null().to_numpy(zero_copy_only=False)
        start_idx = np.minimum(
            np.searchsorted(self.numbers, node_ids), len(self.numbers) - 1
        )
        active_rows = np.flatnonzero((self.numbers[start_idx] == node_ids) & ~done)
        end_idx = self._descend(values[active_rows], start_idx[active_rows])
        node_ids[active_rows] = self.child_numbers[
            end_idx, self._side(values, active_rows, end_idx)
        ]
        done[active_rows] = self.features[end_idx] < 0
        prob_sums = prob_sums.copy()
        prob_sums[active_rows] += np.where(
            done[active_rows, None], self.shares[end_idx], 0
        )
        return pa.array(node_ids, mask=done), prob_sums

    def _side(
        self, values: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        return (
            values[row_idx, self.features[node_idx]] > self.thresholds[node_idx]
        ).view(np.int8)

    def _descend(self, values: np.ndarray, node_idx: np.ndarray) -> np.ndarray:
        """Advance ``node_idx`` in place to each row's leaf, or to its last node in this page."""
        active_rows = np.arange(len(values))
        while len(active_rows):
            current = node_idx[active_rows]
            child_idx = self.children[current, self._side(values, active_rows, current)]
            has_child = child_idx >= 0
            active_rows = active_rows[has_child]
            node_idx[active_rows] = child_idx[has_child]
        return node_idx


@dataclass(frozen=True)
class Tree:
    """An entire tree stored as split nodes and deduplicated leaves, in about nine bytes per node.

    ``root`` and ``children`` hold the index of a split node, or ~i for row i of ``shares``.
    """

    root: int
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Tree | None":
        """Build a tree from a table in the ``Nodes.of`` format, or return None if it is invalid."""
        nodes = Nodes.of(table)
        if not nodes.is_whole():
            return None
        is_split = nodes.features >= 0
        leaf_probs, leaf_idx = _distinct_rows(nodes.shares[~is_split])
        node_idx = is_split.cumsum(dtype=np.int32) - 1
        node_idx[~is_split] = ~leaf_idx
        return cls(
            node_idx[nodes.numbers == 0].item(),
            nodes.features[is_split].astype(np.min_scalar_type(nodes.features.max())),
            nodes.thresholds[is_split],
            node_idx[nodes.children[is_split]],
            leaf_probs,
        )

    def leaf_shares(self, values: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf that each row reaches."""
        node_idx = np.full(len(values), self.root)
        active_rows = np.flatnonzero(node_idx >= 0)
        current = node_idx[active_rows]
        while len(active_rows):
            feature_values = values.take(
                active_rows * values.shape[1] + self.features.take(current)
            )
            node_idx[active_rows] = current = self.children.take(
                2 * current + (feature_values > self.thresholds.take(current))
            )
            non_leaf = np.flatnonzero(current >= 0)
            active_rows = active_rows.take(non_leaf)
            current = current.take(non_leaf).astype(np.intp)
        return self.shares.take(~node_idx, axis=0)


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and each input row's index among them."""
    row_type = pa.binary(matrix[0].nbytes)
    buffer = pa.py_buffer(matrix.tobytes())
    encoded = pa.Array.from_buffers(
        row_type, len(matrix), [None, buffer]
    ).dictionary_encode()
    inverse_idx = encoded.indices.to_numpy()
    distinct = np.empty((len(encoded.dictionary), matrix.shape[1]))
    distinct[inverse_idx] = matrix
    return distinct, inverse_idx


def serialize_compressed(tree_or_page: Tree | Nodes) -> bytes:
    """Pickle and compress a tree or page for transfer between tasks."""
    return zlib.compress(pickle.dumps(tree_or_page), 1)


def inflated(member: bytes | pa.Buffer) -> Tree | Nodes:
    """Deserialize a tree or page produced by ``serialize_compressed``."""
    return pickle.loads(zlib.decompress(member))


@dataclass(frozen=True)
class CompressedForest:
    """The compressed trees of a broadcast forest, deserialized lazily by the tasks that use them."""

    members: Sequence[bytes]

    @cached_property
    def unpacked(self) -> list:
        return list(map(inflated, self.members))
