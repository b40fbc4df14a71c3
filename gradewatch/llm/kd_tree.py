"""KD-tree for maximum inner product search over one shard of integer vectors."""

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1

# float64 represents integers exactly below this limit and multiplies far faster than int64.
_MAX_EXACT_DOUBLE_INT = 2.0**53
# Upper bounds are padded by this fraction of the largest possible product to cover rounding error.
_ROUNDING_TOLERANCE = 1e-12


class _TopKCandidates:
    """Running top-k candidates per query, ordered by descending score, then ascending id."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), dtype=np.int64)
        self.needed = min_scores.copy()

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates into the top k and update each query's score threshold."""
        updated = np.unique(queries)
        k = self.scores.shape[1]
        queries = np.concatenate([queries, np.repeat(updated, k)])
        ids = np.concatenate([ids, self.ids[updated].ravel()])
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        order = np.lexsort((ids, -scores, queries))
        top_k = order[np.searchsorted(queries[order], updated)[:, None] + np.arange(k)]
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]
        self.needed[updated] = np.maximum(
            self.needed[updated], self.scores[updated, -1]
        )


class KdTree:
    """KD-tree split at the median of the widest dimension, down to ``leaf_size`` vectors or fewer.

    Node n has children 2n + 1 and 2n + 2, and stores the minimum bounding box of its vectors.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        num_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        self._first_leaf = num_leaves - 1
        self._low, self._high = np.zeros((2, 2 * num_leaves - 1, vectors.shape[1]))
        self._spans = [(0, len(ids))]
        order = np.arange(len(ids))
        for node in range(2 * num_leaves - 1):
            start, stop = self._spans[node]
            points = vectors[order[start:stop]]
            self._low[node], self._high[node] = points.min(axis=0), points.max(axis=0)
            if node < self._first_leaf:
                split_dim = np.argmax(self._high[node] - self._low[node])
                mid = len(points) // 2
                order[start:stop] = order[start:stop][
                    np.argpartition(points[:, split_dim], mid)
                ]
                self._spans += [(start, start + mid), (start + mid, stop)]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self.products_computed = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top k vectors that meet its minimum score.

        Self-matches are excluded, and unfilled slots have ``NO_SCORE``. Each query runs a
        best-first search with its own frontier and stops when no bounding box can reach its k-th
        score. Queries advance in lockstep, so those at the same leaf share one matrix product.
        """
        top_k = _TopKCandidates(min_scores, k)
        max_scores = np.abs(queries) @ np.maximum(
            np.abs(self._low[0]), np.abs(self._high[0])
        )
        dtype = np.float64 if max_scores.max() < _MAX_EXACT_DOUBLE_INT else np.int64
        queries, vectors = queries.astype(dtype), self._vectors.astype(dtype)
        frontier = np.full((len(queries), len(self._spans)), -np.inf)

        def push_nodes(query_idx: np.ndarray, nodes: np.ndarray) -> None:
            batch = queries[query_idx]
            corner = np.where(batch > 0, self._high[nodes], self._low[nodes])
            frontier[query_idx, nodes] = (
                np.vecdot(batch, corner) + _ROUNDING_TOLERANCE * max_scores[query_idx]
            )

        def scan_leaf(query_idx: np.ndarray, leaf: int) -> None:
            rows = slice(*self._spans[leaf])
            ids = self._ids[rows]
            scores = (queries[query_idx] @ vectors[rows].T).astype(np.int64)
            self.products_computed += scores.size
            is_candidate = (scores >= top_k.needed[query_idx, None]) & (
                ids != query_ids[query_idx, None]
            )
            if is_candidate.any():
                query, row = np.nonzero(is_candidate)
                top_k.offer(query_idx[query], ids[row], scores[query, row])

        active = np.arange(len(queries))
        push_nodes(active, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] >= top_k.needed[active]
            active, nodes = active[can_improve], nodes[can_improve]
            frontier[active, nodes] = -np.inf
            is_internal = nodes < self._first_leaf
            for child in (1, 2):
                push_nodes(active[is_internal], 2 * nodes[is_internal] + child)
            for leaf in np.unique(nodes[~is_internal]):
                scan_leaf(active[nodes == leaf], leaf)
        return top_k.ids, top_k.scores
