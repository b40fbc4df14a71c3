"""Readers for input tables and raw text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators.ordering import with_row_number
from gradewatch.session import create_small_df
from gradewatch.sources import files
from gradewatch.sources.layouts import TABLE_SCHEMAS
from gradewatch.sources.store import Outputs, StoredTable, union_by_name

# Batch name used when seeding an output table from an input table.
SEED_BATCH_NAME = "carried-over"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the union of ``name.parquet`` (a file or directory) and the stored table ``name``."""
    path = f"{data_dir}/{name}"
    table = StoredTable(spark, path)
    if not files.exists(spark, f"{path}.parquet"):
        return table.read()
    input_df = spark.read.load(
        f"{files.literal(path)}.parquet", "parquet", TABLE_SCHEMAS.get(name)
    )
    return union_by_name([input_df, table.read()]) if table.exists() else input_df


def is_same_folder(data_dir: str, outputs: Outputs) -> bool:
    """Return whether a job writes to its input directory, so its inputs include its own writes."""
    return (
        len(
            {
                files.qualify_path(outputs.spark, path)
                for path in (data_dir, outputs.path)
            }
        )
        == 1
    )


def seed_output_table(data_dir: str, outputs: Outputs, name: str) -> None:
    """Copy an input table, if it exists, to the output table of the same name, at most once."""
    if not is_same_folder(data_dir, outputs) and has_table(
        outputs.spark, data_dir, name
    ):
        outputs.table(name).append(
            read_table(outputs.spark, data_dir, name), SEED_BATCH_NAME
        )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``read_table`` would find the table. Raise if ``data_dir`` does not exist."""
    if not files.exists(spark, str(data_dir)):
        raise FileNotFoundError(f"there is no folder {data_dir}")
    path = f"{data_dir}/{name}"
    return files.exists(spark, f"{path}.parquet") or StoredTable(spark, path).exists()


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist yet."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_small_df(spark, [], TABLE_SCHEMAS[name])


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive parsing runs on all cores.

    An input with at least one partition per core, as any large input has, is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], file_column: str
) -> DataFrame:
    """Read text files into ``file_column`` (the path), ``line_no`` and ``line_text`` columns.

    Directories are read recursively and missing paths are ignored. An empty file yields one blank
    line numbered 0, so that it still appears in the result. Line numbers stay correct when large
    files are split and read in parallel.
    """
    existing_paths = [path for path in paths if files.exists(spark, path)]
    file_paths = sorted(
        {name for path in existing_paths for name in files.list_data_files(spark, path)}
    )
    placeholders_df = create_small_df(
        spark,
        [{file_column: name, "line_no": 0, "line_text": ""} for name in file_paths],
        f"{file_column} string, line_no bigint, line_text string",
    )
    if not file_paths:
        return placeholders_df
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    text_df = spark.read.text(list(map(files.literal, file_paths))).select(
        path.alias(file_column),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_row_number(
        text_df, ["block", "serial"], by=[file_column], name="line_no"
    )
    lines_df = numbered_df.select(*placeholders_df.columns)
    non_empty_files_df = text_df.select(file_column).distinct()
    return lines_df.unionByName(
        placeholders_df.join(non_empty_files_df, file_column, "left_anti")
    )
