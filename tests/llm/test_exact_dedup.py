"""Tests for exact text deduplication."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gradewatch.llm import queries
from gradewatch.llm.exact_dedup import mark_exact_duplicates
from gradewatch.session import BROADCAST_BYTES, TASK_ROWS, configured


@pytest.mark.parametrize("flood_id, broadcast_bytes", [(-1, 1 << 20), (None, 0)])
def test_skewed_duplicates_with_same_id_are_spread_across_partitions(
    spark, flood_id, broadcast_bytes
):
    is_hot_key = F.col("id") % 3 == 0
    docs_df = spark.range(0, 9600, numPartitions=32).select(
        F.when(is_hot_key, flood_id).otherwise(F.col("id")).alias("doc_id"),
        F.when(is_hot_key, "flood").otherwise(F.col("id").cast("string")).alias("text"),
    )
    settings = {
        TASK_ROWS: 100,
        BROADCAST_BYTES: broadcast_bytes,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, settings):
        rows = (
            mark_exact_duplicates(docs_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    hot_key_rows = [row for row in rows if row.text == "flood"]
    assert (len(rows), len(hot_key_rows)) == (9600, 3200)
    assert {(row.keep_id, row.group_size, row.kept) for row in hot_key_rows} == {
        (flood_id, 3200, True)
    }
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 2
    )
