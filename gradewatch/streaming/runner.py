"""Helpers to read a table as a file stream and write a stream to an idempotent sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradewatch.session import (
    STREAM_BATCH_BYTES,
    configured,
    get_size_limit,
    create_small_df,
)
from gradewatch.sources import files
from gradewatch.sources.layouts import TABLE_SCHEMAS
from gradewatch.sources.store import Outputs, union_by_name
from gradewatch.sources.tables import has_table

# Session config key for the trigger interval, such as "1 minute". If set, a stream keeps polling
# for new files at that interval. Otherwise it stops after processing all available data.
STREAM_INTERVAL = "spark.gradewatch.streamInterval"

Sink = Callable[[DataFrame, str], object]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, with_appends: bool = True
) -> DataFrame:
    """Stream the Parquet files in ``name.parquet`` and those appended to the stored table ``name``.

    A stream that appends to that same table must set ``with_appends=False``. A backlog is
    processed in size-limited micro-batches.
    """
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    read_options = {"maxBytesPerTrigger": get_size_limit(spark, STREAM_BATCH_BYTES)}
    # A plain path must be a directory, so use a glob to also match single-file tables.
    pattern = f"{files.literal(data_dir)}/{{{name}}}.parquet"
    input_df = spark.readStream.load(
        pattern, "parquet", TABLE_SCHEMAS[name], **read_options
    )
    if not with_appends:
        return input_df

    table = Outputs(spark, data_dir).table(name)
    schema = (
        table.read().drop("log_date").schema if table.exists() else TABLE_SCHEMAS[name]
    )
    appended_df = spark.readStream.load(
        table.appended_pattern(),
        "parquet",
        schema,
        recursiveFileLookup=True,
        **read_options,
    )
    return union_by_name([input_df, appended_df])


def run_stream(
    stream_df: DataFrame,
    outputs: Outputs,
    name: str,
    sink: Sink,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query, calling ``sink`` with the DataFrame and name of each micro-batch.

    After a restart, Spark replays the unfinished batch under the same name, which lets the sink be
    idempotent. For a streaming aggregation, the sink receives only the updated groups. If the
    stream has never had input, the sink is called with one empty batch so that its tables exist.
    """
    spark = outputs.spark
    checkpoint_dir = f"{outputs.path}/checkpoints/{name}"
    interval = spark.conf.get(STREAM_INTERVAL, None)
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: sink(batch_df, f"{name}-{batch_id}")
        )
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query captures the session config at startup, so the override only needs to cover start().
    conf_overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with configured(spark, conf_overrides):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.matching(spark, checkpoint_dir, "commits/[0-9]*"):
        sink(create_small_df(spark, [], stream_df.schema), f"{name}-empty")
