"""Exactly-once streaming ingestion of log lines, predictions, requests and registrations.

Duplicates can arrive arbitrarily far apart: a watermark would drop late first occurrences, and
without one state would grow unbounded. These streams are stateless and instead check each batch
against the target table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators import log_records, scoring
from gradewatch.session import cached
from gradewatch.sources.models import read_production_model
from gradewatch.sources.prediction_log import PredictionLog
from gradewatch.sources.registry import Registry
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import is_same_folder, repartition_if_small
from gradewatch.streaming.runner import read_stream, run_stream

__all__ = [
    "stream_deduplicate_log",
    "stream_experiment_registry",
    "stream_log_validation",
    "stream_score_requests",
]


def stream_log_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid log lines into ``log_records`` and write invalid ones to ``log_quarantine``.

    Quarantined lines keep their raw text. Return one row per non-blank line, with its sink.
    """
    outputs = Outputs(spark, output_dir)
    records_table = outputs.table("log_records")
    quarantine_table = outputs.table("log_quarantine")

    def validate_batch(batch_df: DataFrame, batch: str) -> None:
        parsed_df = log_records.parse_log_lines(repartition_if_small(batch_df))
        with cached(log_records.without_valid_text(parsed_df)) as parsed_df:
            records_table.append(log_records.accepted(parsed_df), batch)
            quarantine_table.append(log_records.rejected(parsed_df), batch)

    run_stream(
        read_stream(spark, data_dir, "log_lines"),
        outputs,
        "log_validation",
        validate_batch,
    )
    key_columns = ["file_id", "line_no"]
    record_columns = ["prediction_id", "logged_at", "success", "latency_seconds"]
    accepted_df = records_table.read().select(
        *key_columns, F.lit("accepted").alias("sink"), *record_columns
    )
    quarantined_df = quarantine_table.read().select(
        *key_columns, F.lit("quarantine").alias("sink"), "reason"
    )
    return quarantined_df.unionByName(accepted_df, allowMissingColumns=True)


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the production model, logging each once even if retried."""
    outputs = Outputs(spark, output_dir)
    model = read_production_model(spark, data_dir)
    log = PredictionLog(outputs)

    def score_batch(batch_df: DataFrame, batch: str) -> None:
        scored_df = log_records.to_table_records(
            scoring.score_requests(repartition_if_small(batch_df), model)
        )
        log.append_new(scoring.with_latency(scored_df), batch)

    run_stream(
        read_stream(spark, data_dir, "scoring_requests"),
        outputs,
        "scoring",
        score_batch,
    )
    prediction_columns = ["success", "prediction", "confidence", "model_version"]
    responses_df = log.read().filter("request_id IS NOT NULL")
    return responses_df.selectExpr(
        "request_id", "dataset_id", "logged_at AS received_at", *prediction_columns
    )


def stream_deduplicate_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the incoming prediction log and write the full records to the output table."""
    outputs = Outputs(spark, output_dir)
    if is_same_folder(data_dir, outputs):
        raise ValueError(
            "the deduplicated log needs a folder apart from the delivered one"
        )
    log = PredictionLog(outputs)

    def deduplicate_batch(batch_df: DataFrame, batch: str) -> None:
        log.append_new(log_records.without_copies(batch_df), batch)

    run_stream(
        read_stream(spark, data_dir, "prediction_log"),
        outputs,
        "deduplication",
        deduplicate_batch,
    )
    prediction_columns = ["prediction", "confidence", "latency_seconds", "success"]
    return log.read().select(
        "prediction_id", "log_date", "logged_at", "dataset_id", *prediction_columns
    )


def stream_experiment_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the experiment registry from registrations that may be late or duplicated."""
    outputs = Outputs(spark, output_dir)
    registry = Registry(outputs)
    in_place = is_same_folder(data_dir, outputs)
    registrations_df = read_stream(
        spark, data_dir, "experiment_records", with_appends=not in_place
    )
    run_stream(registrations_df, outputs, "registration", registry.register)
    return registry.current().selectExpr(
        "experiment_id",
        "registration_id",
        "registered_at",
        "status",
        "completed_at",
        "bigint(size(candidates)) AS candidate_count",
        "error_message",
    )
