"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewatch.llm.columns import unique_column_name
from gradewatch.session import new_scratch_path
from gradewatch.sources import files


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which scales with cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to a new Parquet directory and read it back.

    ``path`` defaults to a new location in the shared scratch directory. Unlike a checkpoint, the
    output is compressed and supports column pruning.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(path))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key``. Each partition is deduplicated before the shuffle."""
    rank_col = unique_column_name(df, "number")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def sample_documents(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` ``doc_id`` values from ``ids`` by hash and return their documents.

    Broadcasts only the sampled ids, which avoids shuffling text.
    """
    sampled_ids = (
        ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(limit)
    )
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
