"""Exact text deduplication using a 128-bit hash, verified by byte-for-byte comparison.

Hashes identify candidate duplicates. Only those rows are regrouped by their full text, so a hash
collision, even a crafted one, never merges different texts. Each group is salted by id into as many
buckets as there are shuffle partitions. Salting cannot split a hot key whose rows have the same id
or a null id, so those rows are counted and marked within their existing partitions.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.llm.columns import identity, unique_column_name, text_or_empty
from gradewatch.llm.tables import deduplicate_by_key, shuffle_partitions
from gradewatch.operators.joins import lookup_join
from gradewatch.session import TASK_ROWS, materialize, get_size_limit

KeepStrategy = Literal["smallest", "largest"]
_KeepAggregate = Callable[[str], Column]

_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")
# Any salt bucket outside the 10,000 largest holds under 0.01% of the rows.
_MAX_HOT_HASHES = 10_000


def _find_hot_hashes(bucket_counts: DataFrame, num_buckets: int) -> list:
    """Return hashes with a salt bucket that is too large for one task and far above average."""
    max_rows = (
        get_size_limit(bucket_counts.sparkSession, TASK_ROWS)
        + 2 * F.col("copies") / num_buckets
    )
    skewed = (
        bucket_counts.filter(F.col("count") > max_rows)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_HASHES)
    )
    return sorted({bucket.digest for bucket in skewed.collect()})


def _group_aggregates(keep_agg: _KeepAggregate) -> list[Column]:
    return [keep_agg("doc_id").alias("keep_id"), F.count("*").alias("group_size")]


def _mark_with_salting(
    hashed: DataFrame, duplicate_keys: DataFrame, keep_agg: _KeepAggregate
) -> DataFrame:
    """Mark duplicates after one shuffle by hash and salt, the two columns of ``duplicate_keys``."""
    digest, salt = join_keys = duplicate_keys.columns
    spark = hashed.sparkSession
    content = unique_column_name(hashed, "content")
    # Use a shuffle hash join if the keys fit in each task, so only duplicate texts need sorting.
    if duplicate_keys.count() <= shuffle_partitions(spark) * get_size_limit(
        spark, TASK_ROWS
    ):
        duplicate_keys = duplicate_keys.hint("shuffle_hash")
    unique_docs = hashed.join(duplicate_keys, join_keys, "left_anti").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    candidates = hashed.join(duplicate_keys, join_keys, "left_semi").withColumn(
        content, text_or_empty()
    )
    content_window = Window.partitionBy(digest, content)
    groups = (
        candidates.groupBy(digest, salt, content)
        .agg(*_group_aggregates(keep_agg))
        .withColumns(
            {
                "keep_id": keep_agg("keep_id").over(content_window),
                "group_size": F.sum("group_size").over(content_window),
            }
        )
    )
    marked = candidates.join(groups, [digest, salt, content])
    return unique_docs.drop(digest, salt).union(marked.drop(digest, salt, content))


def _mark_with_lookup(docs: DataFrame, keep_agg: _KeepAggregate) -> DataFrame:
    """Mark heavily duplicated texts using map-side aggregation and a lookup join on the totals."""
    keyed = docs.select(
        F.struct("*").alias("row"), "doc_id", text_or_empty().alias("content")
    )
    groups = materialize(keyed.groupBy("content").agg(*_group_aggregates(keep_agg)))
    marked = lookup_join(keyed, groups, ["content"], frequency="group_size")
    return marked.select("row.*", "keep_id", "group_size")


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` (number of rows with the same text) and ``kept`` to each row.

    Among identical texts, the smallest or largest id is kept, depending on ``keep``. Null and empty
    texts are treated as equal. Duplicate rows are counted individually and marked identically. A
    null id is kept only if no row with that text has an id. Texts are compared in full, other
    columns are passed through, and empty input returns an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    keep_agg = F.min if keep == "smallest" else F.max
    docs = docs.drop(*_DEDUP_COLUMNS)
    num_buckets = shuffle_partitions(docs.sparkSession)
    # Non-nullable join keys give all the joins the same input, so they reuse one shuffle.
    digest = content_hash(text_or_empty())
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id"), num_buckets), F.lit(0))
    bucket_counts = materialize(
        docs.select(digest.alias("digest"), salt.alias("salt"))
        .groupBy("digest", "salt")
        .count()
        .withColumn("copies", F.sum("count").over(Window.partitionBy("digest")))
        .filter("copies > 1")
    )
    hot_hashes = _find_hot_hashes(bucket_counts, num_buckets)

    keys = {
        unique_column_name(docs, "digest"): digest,
        unique_column_name(docs, "salt"): salt,
    }
    hashed = docs.filter(~digest.isin(hot_hashes)).withColumns(keys)
    marked = _mark_with_salting(
        hashed, bucket_counts.select("digest", "salt").toDF(*keys), keep_agg
    )
    if hot_hashes:
        marked = marked.union(
            _mark_with_lookup(docs.filter(digest.isin(hot_hashes)), keep_agg)
        )
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return one row per text, as chosen by ``mark_exact_duplicates``, with its ``group_size``."""
    kept_docs = mark_exact_duplicates(docs, keep).filter("kept").drop("keep_id", "kept")
    key_col = unique_column_name(kept_docs, "document")
    return deduplicate_by_key(kept_docs.withColumn(key_col, identity()), key_col).drop(
        key_col
    )
