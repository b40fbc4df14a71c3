"""Prediction log storage in Parquet or JSON Lines, partitioned by UTC date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions.times import next_midnight, utc_midnight
from gradewatch.operators.joins import fits_broadcast
from gradewatch.operators.log_records import LOG_KEYS
from gradewatch.operators.summary import log_date
from gradewatch.session import materialize
from gradewatch.sources import files
from gradewatch.sources.store import Outputs, StoredTable
from gradewatch.sources.tables import (
    SEED_BATCH_NAME,
    has_table,
    is_same_folder,
    read_table,
    read_table_or_empty,
)


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``prediction_log`` table, or return an empty DataFrame if it does not exist yet."""
    return read_table_or_empty(spark, data_dir, "prediction_log")


def filter_by_days(log_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter the log to the given UTC days, allowing partition pruning and row group skipping."""
    if not days:
        return log_df.limit(0)
    if "log_date" in log_df.columns:
        log_df = log_df.filter(F.col("log_date").isin(days) | F.isnull("log_date"))
    if "logged_at" not in log_df.columns:
        return log_df
    start = utc_midnight(min(days).isoformat())
    end = next_midnight(F.lit(max(days)))
    in_range = (F.col("logged_at") >= start) & (F.col("logged_at") < end)
    return log_df.filter(in_range).filter(log_date().isin(days))


class PredictionLog:
    """The append-only log written by all scoring jobs and read by all monitoring jobs."""

    name = "prediction_log"

    def __init__(self, outputs: Outputs) -> None:
        self._outputs = outputs
        self.stored = self._table(outputs)

    def start_from(self, data_dir: str) -> None:
        """Seed this log from the log in another directory, at most once."""
        if not is_same_folder(data_dir, self._outputs):
            self.append(
                read_prediction_log(self._outputs.spark, data_dir), SEED_BATCH_NAME
            )

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append records without deduplicating them. A named batch is written only once."""
        self.stored.append(self._shaped(df.withColumn("log_date", log_date())), batch)

    def append_new(
        self, df: DataFrame, batch: str | None = None, any_day: bool = False
    ) -> None:
        """Append the records whose IDs are not in the log yet. IDs must be unique within ``df``.

        A small batch's IDs are broadcast to avoid shuffling the log. Duplicates share a timestamp,
        so only the days present in the batch are scanned; set ``any_day`` if an ID can reappear
        with a different timestamp.
        """
        if self.stored.has_batch(batch):
            return
        spark = self._outputs.spark
        output_dir = self._outputs.path
        if files.exists(spark, output_dir) and has_table(spark, output_dir, self.name):
            incoming_df = materialize(df.select("prediction_id", log_date()))
            existing_df = read_table(spark, output_dir, self.name)
            if not any_day:
                existing_df = filter_by_days(
                    existing_df, incoming_df.agg(F.collect_set("log_date")).first()[0]
                )
            if fits_broadcast(incoming_df):
                existing_df = existing_df.join(
                    F.broadcast(incoming_df), "prediction_id", "left_semi"
                )
            existing_ids_df = existing_df.select("prediction_id").distinct()
            df = df.join(existing_ids_df, "prediction_id", "left_anti")
        # Records arrive partitioned by ID. Rebalance so tasks don't each write a small file per day.
        self.append(
            df.withColumn("log_date", log_date()).hint("rebalance", "log_date"), batch
        )

    def read(self) -> DataFrame:
        """Read all records, deriving ``log_date`` where it is missing."""
        df = read_table(self._outputs.spark, self._outputs.path, self.name)
        if "logged_at" not in df.columns:
            return df
        date_columns = ["log_date"] if "log_date" in df.columns else []
        return df.withColumn("log_date", F.coalesce(*date_columns, log_date()))

    def _table(self, outputs: Outputs) -> StoredTable:
        return outputs.table(self.name, ["log_date"])

    def _shaped(self, df: DataFrame) -> DataFrame:
        return df


class JsonLinesLog(PredictionLog):
    """A JSON Lines export of the log. Records must have ``logged_at`` and a map of features."""

    name = "prediction_log_jsonl"

    def _table(self, outputs: Outputs) -> StoredTable:
        return outputs.json(self.name, ["log_date"])

    def _shaped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("timestamp", F.col("logged_at")).select(
            *LOG_KEYS, "log_date"
        )
