"""Aggregation on high-cardinality keys, with a task size that is independent of table size."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.session import TASK_ROWS, get_size_limit

# Shards are hash-partitioned across tasks, which is only balanced if each task gets many.
_SHARDS_PER_TASK = 256

# Rows sampled per task to detect hot keys, and the maximum number of hot keys tracked. Any key
# beyond that limit accounts for under 0.01% of the rows.
_SAMPLED_ROWS, _HOT_KEYS = 200, 10_000


def _rows_per_task(spark: SparkSession) -> int:
    return 4 * get_size_limit(spark, TASK_ROWS)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(sql.quoted, keys))})"


@dataclass(frozen=True)
class Census:
    """Approximate row counts and hot key hashes for each kind of row."""

    sizes: Counter[int]
    crowding: defaultdict[int, list[int]]

    @classmethod
    def take(cls, df: DataFrame, keys: Sequence[str], kind: Column) -> "Census":
        """Count the rows and sample their keys in one pass."""
        rows_per_task = _rows_per_task(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS / rows_per_task)
        # Unsampled rows, and then rows with rare keys, are counted under a null key.
        sampled_key = F.when(F.rand(seed=0) < fraction, F.expr(_key_hash(keys)))
        key_counts = (
            df.select(kind.alias("kind"), sampled_key.alias("key"))
            .groupBy("kind", "key")
            .count()
        )
        hot_key = F.when(F.col("count") > fraction * rows_per_task / 2, F.col("key"))
        counts = key_counts.groupBy("kind", hot_key.alias("hot")).agg(
            F.sum("count").alias("size")
        )
        top_counts = counts.orderBy(F.isnotnull("hot"), F.desc("size")).limit(_HOT_KEYS)

        row_counts = Counter()
        hot_hashes = defaultdict(list)
        for row in top_counts.collect():
            row_counts[row.kind] += row.size
            if row.hot is not None:
                hot_hashes[row.kind].append(row.hot)
        return cls(row_counts, hot_hashes)

    def row_count(self, *kinds: int) -> int:
        """Return the total number of rows of the given kinds."""
        return sum(self.sizes[kind] for kind in kinds)

    def hot_keys(self, *kinds: int) -> list[int]:
        """Return the hashes of the keys that are hot in any of the given kinds."""
        return sorted({key for kind in kinds for key in self.crowding[kind]})


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` narrow rows: one, or at least one per core."""
    num_tasks = math.ceil(row_count / _rows_per_task(spark))
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def aggregate_in_shards(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Apply ``aggregate_fn`` to about ``row_count`` rows, with a ``_shard`` hashed from ``keys``.

    ``aggregate_fn`` must also group by ``_shard``, and then adds no shuffle. By default, Spark would
    hold a whole file split's keys in one task, and then a fixed fraction of all keys. Rows with hot
    keys skip the repartition and are aggregated in their input partitions, at the cost of another
    scan. Hot keys are detected by sampling unless ``hot_hashes`` is given; they only affect how
    rows are partitioned, never the result.
    """
    num_tasks = task_count(df.sparkSession, row_count)
    if num_tasks == 1:
        return aggregate_fn(df.withColumn("_shard", F.lit(0)))

    if hot_hashes is None:
        hot_hashes = Census.take(df, keys, F.lit(0)).hot_keys(0)
    key_hash = _key_hash(keys)
    hot_literals = ", ".join(f"{value}L" for value in hot_hashes)
    is_hot = F.expr(f"{key_hash} IN ({hot_literals})") if hot_hashes else F.lit(False)
    sharded = df.withColumn(
        "_shard", F.expr(f"pmod({key_hash}, {num_tasks * _SHARDS_PER_TASK})")
    )
    aggregated = aggregate_fn(sharded.filter(~is_hot).repartition(num_tasks, "_shard"))
    return (
        aggregated.unionByName(aggregate_fn(sharded.filter(is_hot)))
        if hot_hashes
        else aggregated
    )
