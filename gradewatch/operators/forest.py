"""Scoring with a random forest that is stored as a table of nodes.

A node has ``tree_no``, ``node_no`` (0 is the root), one probability per label and, unless it is a
leaf, a split: a ``feature_name`` value at or below ``threshold`` goes to ``left_no``, any other to
``right_no``. The forest's probabilities are the mean over the leaves that a row reaches.

The forest is always shipped to the input rows, which are never replicated or shuffled. A forest
too large to broadcast is applied in parts, each a group of trees or a page of one tree, and the
rows accumulate their probability sums across parts. Tasks link and serialize the nodes and read
each part from shared storage, so a large forest never passes through the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions.numeric import to_double_array
from gradewatch.functions.rules import label_index
from gradewatch.operators.blocks import Update, materialize_chunks, update_blocks
from gradewatch.operators.classifiers import with_prediction
from gradewatch.operators.ordering import with_row_number
from gradewatch.operators.tree_walk import (
    INVALID_FOREST_MESSAGE,
    Nodes,
    CompressedForest,
    Tree,
    serialize_compressed,
    inflated,
)
from gradewatch.schema import QUALITY_SCHEMA, RecordSchema
from gradewatch.session import (
    BROADCAST_TREE_NODES,
    materialize,
    ship_package,
    get_size_limit,
    get_max_values_per_task,
)

type Link = Callable[[pa.Table], Tree | Nodes | None]

# Each part costs a pass over the rows, so the part size limit is at least a few megabytes.
LEAST_PART_NODES = 50_000

# A paged node keeps its node numbers and probabilities, so it uses as much memory as this many
# nodes of an unpaged tree.
_PAGE_NODE_SIZE = 8

# Approximate number of nodes serialized per task.
_PACKING_NODES = 250_000


def part_nodes(spark: SparkSession) -> int:
    """Return the maximum number of nodes in one part of a large forest."""
    return max(get_size_limit(spark, BROADCAST_TREE_NODES), LEAST_PART_NODES)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _pack_trees(nodes: DataFrame, node_count: int, link_fn: Link) -> DataFrame:
    """Link and serialize each tree on the executors. ``member`` is null for an invalid tree."""

    def serialize_tree(table: pa.Table) -> pa.Table:
        linked = link_fn(table)
        payload = pa.array([linked and serialize_compressed(linked)], pa.binary())
        return pa.table(
            {"tree_no": table["tree_no"][:1].cast(pa.int64()), "member": payload}
        )

    trees = nodes.repartition(node_count // _PACKING_NODES + 1, "tree_no").groupBy(
        "tree_no"
    )
    return trees.applyInArrow(serialize_tree, "tree_no bigint, member binary")


def _materialize_part(nodes: DataFrame, node_count: int, link_fn: Link) -> DataFrame:
    """Write a part's serialized trees to shared storage in order. Raise if any is invalid."""
    part = materialize_chunks(
        _pack_trees(nodes, node_count, link_fn), "tree_no", "member"
    )
    if not part.selectExpr("every(piece IS NOT NULL)").first()[0]:
        raise ValueError(INVALID_FOREST_MESSAGE)
    return part


def _build_broadcast_payload(nodes: DataFrame, node_count: int) -> CompressedForest:
    """Serialize a small forest for broadcasting. Raise if it is empty or invalid."""
    serialized = _pack_trees(nodes, node_count, Tree.of)
    # The JVM holds several copies of what it fetches, so fetch one partition at a time.
    rows = (
        materialize(serialized).toLocalIterator()
        if node_count >= _PACKING_NODES
        else serialized.collect()
    )
    payloads = [row.member for row in sorted(rows)]
    if not payloads or None in payloads:
        raise ValueError(INVALID_FOREST_MESSAGE)
    return CompressedForest(payloads)


@dataclass(frozen=True)
class ForestClassifier:
    """A random forest classifier that supports forests of any size and depth."""

    nodes: DataFrame
    schema: RecordSchema = QUALITY_SCHEMA

    def cut(self, tree_count: int, max_depth: int) -> "ForestClassifier":
        """Truncate a trained forest to its first ``tree_count`` trees and to ``max_depth``.

        Relies on the numbering used in training, where node n has children 2n + 1 and 2n + 2.
        """
        truncated = self.nodes.filter(
            f"tree_no < {tree_count} AND node_no < {2 ** (max_depth + 1) - 1}"
        )
        split_feature = F.expr(f"if(node_no < {2**max_depth - 1}, feature_name, NULL)")
        return replace(self, nodes=truncated.withColumn("feature_name", split_feature))

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the predicted grade. Results are exactly the same for any part size."""
        spark = df.sparkSession
        ship_package(spark)
        df = df.withColumn("_sums", F.array_repeat(F.lit(0.0), len(self.schema.labels)))
        if sum(self._tree_sizes.values()) <= get_size_limit(
            spark, BROADCAST_TREE_NODES
        ):
            df = self._through_trees(df, self._whole)
        else:
            df = _compact_partitions(df)
            for trees, node_count in self._parts(part_nodes(spark)):
                df = self._through_part(df, trees, node_count)
        names = self.schema.probability_columns.values()
        tree_count = len(self._tree_sizes)
        probabilities = {
            name: F.expr(f"_sums[{i}] / {tree_count}") for i, name in enumerate(names)
        }
        return with_prediction(
            df.withColumns(probabilities).drop("_sums"), self.schema, rounded=True
        )

    def release(self) -> None:
        """Destroy the forest's broadcast. Rows classified so far must already be materialized."""
        if forest_broadcast := vars(self).pop("_whole", None):
            forest_broadcast.destroy()

    @cached_property
    def _tree_sizes(self) -> dict[int, int]:
        return dict(sorted(self.nodes.groupBy("tree_no").count().collect()))

    @cached_property
    def _steps(self) -> DataFrame:
        """The nodes with feature indices. A node without a complete split is a leaf (index -1)."""
        unknown_feature_error = F.raise_error(
            F.concat(F.lit("the forest tests an unknown feature: "), "feature_name")
        )
        feature_index = F.coalesce(
            label_index("feature_name", self.schema.feature_names),
            unknown_feature_error,
        )
        split_columns = ("feature_name", "threshold", "left_no", "right_no")
        is_leaf = F.expr(" OR ".join(f"{name} IS NULL" for name in split_columns))
        return self.nodes.select(
            "tree_no",
            "node_no",
            F.when(is_leaf, -1).otherwise(feature_index).alias("feature_no"),
            *[F.expr(f"coalesce({name}, 0) AS {name}") for name in split_columns[1:]],
            to_double_array(self.schema.probability_columns.values()).alias("shares"),
        )

    @cached_property
    def _whole(self) -> Broadcast:
        sc = self.nodes.sparkSession.sparkContext
        return sc.broadcast(
            _build_broadcast_payload(self._steps, sum(self._tree_sizes.values()))
        )

    def _parts(self, max_nodes: int) -> Iterator[tuple[DataFrame, int]]:
        """Yield batches of trees with node counts. Only a one-tree batch can exceed the limit."""
        batch, node_count = [], 0
        for tree_no, tree_size in self._tree_sizes.items():
            if batch and node_count + tree_size > max_nodes:
                yield self._steps.filter(
                    F.col("tree_no").between(batch[0], batch[-1])
                ), node_count
                batch, node_count = [], 0
            batch = [*batch, tree_no]
            node_count = node_count + tree_size
        yield self._steps.filter(F.col("tree_no") >= batch[0]), node_count

    def _through_part(
        self, df: DataFrame, trees: DataFrame, node_count: int
    ) -> DataFrame:
        """Accumulate the leaf probabilities of a batch of trees, paging a single oversized tree."""
        max_nodes = part_nodes(df.sparkSession)
        if node_count <= max_nodes:
            return self._walk(
                df, _materialize_part(trees, node_count, Tree.of), _add_leaf_shares
            )

        _require_valid_tree(trees)
        numbered = with_row_number(trees, ["node_no"], name="place")
        page_size = max(max_nodes // _PAGE_NODE_SIZE, LEAST_PART_NODES)
        df = df.withColumn("_waiting_at", F.lit(0).cast("long"))
        # One pass over the pages suffices in the usual case of children numbered after parents.
        while not df.filter("_waiting_at IS NOT NULL").isEmpty():
            for page_no in range(math.ceil(node_count / page_size)):
                nodes = numbered.filter(f"(place - 1) div {page_size} = {page_no}")
                df = self._walk(
                    df, _materialize_part(nodes, page_size, Nodes.of), _traverse_page
                )
        return df.drop("_waiting_at")

    def _walk(self, df: DataFrame, part: DataFrame, update_fn: Update) -> DataFrame:
        """Apply ``update_fn`` with one part and materialize, so that no task holds two parts."""
        with_vectors = df.withColumn(
            "_vector", to_double_array(self.schema.feature_names)
        )
        return materialize(update_blocks(with_vectors, part, update_fn).drop("_vector"))

    def _through_trees(self, df: DataFrame, trees: Broadcast) -> DataFrame:
        @F.arrow_udf("array<double>")
        def add_leaf_probabilities(vectors: pa.Array, sums: pa.Array) -> pa.Array:
            features = _to_matrix(vectors)
            probabilities = (
                tree.leaf_shares(features) for tree in trees.value.unpacked
            )
            return _to_list_array(sum(probabilities, _to_matrix(sums)))

        vector = to_double_array(self.schema.feature_names)
        return df.withColumn("_sums", add_leaf_probabilities(vector, "_sums"))


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Materialize the rows and coalesce small partitions, since each has to read every part."""
    spark, df = df.sparkSession, materialize(df)
    cores = spark.sparkContext.defaultParallelism
    return df.coalesce(
        cores * (df.count() // (cores * get_max_values_per_task(spark)) + 1)
    )


def _vectors_and_sums(block: pa.Table) -> list[np.ndarray]:
    return [_to_matrix(block[name].combine_chunks()) for name in ("_vector", "_sums")]


def _add_leaf_shares(block: pa.Table, trees: list[pa.Buffer]) -> dict[str, pa.Array]:
    features, sums = _vectors_and_sums(block)
    probabilities = (inflated(tree).leaf_shares(features) for tree in trees)
    return {"_sums": _to_list_array(sum(probabilities, sums))}


def _traverse_page(block: pa.Table, page: list[pa.Buffer]) -> dict[str, pa.Array]:
    features, sums = _vectors_and_sums(block)
    nodes = inflated(page[0])
    next_nodes, updated_sums = nodes.advance(
        features, block["_waiting_at"].combine_chunks(), sums
    )
    return {"_waiting_at": next_nodes, "_sums": _to_list_array(updated_sums)}


def _require_valid_tree(tree: DataFrame) -> None:
    """Raise if the tree is missing its root or a child, or references a node more than once."""
    children = tree.filter("feature_no >= 0").selectExpr(
        "explode(array(left_no, right_no))"
    )
    with_root = children.union(tree.sparkSession.range(1))
    if not with_root.exceptAll(tree.select("node_no")).isEmpty():
        raise ValueError(INVALID_FOREST_MESSAGE)
