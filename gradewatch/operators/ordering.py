"""Row numbering and latest-row selection without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.operators.joins import null_safe_join, lookup_join
from gradewatch.session import TASK_ROWS, materialize, get_size_limit


def find_large_groups(df: DataFrame, by: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys of the groups with more than ``max_rows`` rows."""
    group_sizes = df.groupBy(*by).agg(F.count("*").alias("_size"))
    return group_sizes.filter(f"_size > {max_rows}").drop("_size")


def get_latest_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the latest ``count`` rows of each group, with ``recency`` 1 for the most recent.

    Spark applies the window group limit in every input partition before the shuffle, so a large
    group shuffles only ``count`` rows per partition.
    """
    window = Window.partitionBy(*by).orderBy(*[F.desc(name) for name in order_by])
    ranked = df.withColumn("recency", F.row_number().over(window))
    return ranked.filter(F.col("recency") <= count)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    by: Sequence[str] = (),
    name: str,
) -> DataFrame:
    """Add a 1-based row number in the given order, per group or over the whole table.

    Unless all groups are small, the rows are range-partitioned and sorted in parallel. Each
    partition's row numbers are then offset by the group's row count in the preceding partitions.
    """
    if (
        by
        and find_large_groups(
            df, by, get_size_limit(df.sparkSession, TASK_ROWS)
        ).isEmpty()
    ):
        window = Window.partitionBy(*by).orderBy(*order_by)
        return df.withColumn(name, F.row_number().over(window).cast("long"))

    # Range boundaries come from a sample, so materialize the partitions before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    running_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(*by, "_range", (running_count - F.col("_last")).alias("_offset"))
    )
    if by:
        with_offsets = lookup_join(partitioned, offsets, [*by, "_range"])
    else:
        # The offsets have one row per partition, so they are safe to broadcast.
        with_offsets = null_safe_join(
            partitioned, F.broadcast(offsets), ["_range"], "inner"
        )
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(name)
    )
