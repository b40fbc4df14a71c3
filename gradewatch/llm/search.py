"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so a task holds one shard
and one block no matter how many vectors are duplicates. Each block first searches a single shard.
A query's k-th score there is a lower bound that lets all other shards prune from the start.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.llm.kd_tree import NO_SCORE, KdTree
from gradewatch.llm.tables import written
from gradewatch.session import materialize, ship_package

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
LEAF_ROWS = 256

_RESULT_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vector = F.when(squared_norm < 2.0**63, F.col("vector"))
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return written(
        typed.groupBy("vec_id").agg(F.max(valid_vector).alias("vector")).dropna()
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding all rows to a common width."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = max(1, *(dims.max() for dims in lengths))
    matrices = [np.zeros((len(table), width), dtype=np.int64) for table in tables]
    for table, dims, matrix in zip(tables, lengths, matrices):
        matrix[np.arange(width) < dims[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices


def _search_shards(
    vectors: DataFrame, queries: DataFrame, k: int, leaf_rows: int
) -> DataFrame:
    """Find each query's top ``k`` among the vectors with the same ``shard`` and ``block``."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                {name: pa.array([], pa.int64()) for name in _RESULT_COLUMNS}
            )
        points, query_vectors = _to_padded_matrices(shard, block)
        query_ids = block["query_id"].to_numpy()
        lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()
        tree = KdTree(shard["vec_id"].to_numpy(), points, leaf_rows)
        ids, scores = tree.search(query_ids, query_vectors, lower_bounds, k)
        hits = np.nonzero(scores != NO_SCORE)
        return pa.table(
            [query_ids[hits[0]], ids[hits], scores[hits]], names=_RESULT_COLUMNS
        )

    ship_package(vectors.sparkSession)
    cogrouped = vectors.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, or all of them if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector``. The result has ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and queries skip their own id.

    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. A row
    is dropped if its id, its vector or any component is null, or if its squared norm overflows
    64 bits. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries).toDF("query_id", "vector")
    n_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), n_shards))
    vectors = vectors.withColumn("block", _explode_range(n_blocks))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), n_blocks))
    first_shard = F.col("block") % n_shards
    is_first = F.col("shard") == first_shard

    unbounded = queries.withColumns(
        {"shard": first_shard, "floor": F.lit(None).cast("long")}
    )
    first_pass = materialize(
        _search_shards(vectors.filter(is_first), unbounded, k, leaf_rows)
    )
    bounds = first_pass.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded = queries.join(bounds, "query_id", "left").withColumn(
        "shard", _explode_range(n_shards)
    )
    second_pass = _search_shards(
        vectors.filter(~is_first), bounded.filter(~is_first), k, leaf_rows
    )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first_pass.union(second_pass).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
