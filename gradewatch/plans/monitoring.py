"""Jobs that summarize the ``prediction_log``. Duplicate rows are counted unless otherwise noted."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gradewatch.operators import promotion, summary
from gradewatch.schema import QUALITY_SCHEMA
from gradewatch.sources.daily_totals import DailyTotals
from gradewatch.sources.prediction_log import read_prediction_log
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

__all__ = [
    "failure_reasons",
    "latency_percentiles_approx",
    "latest_prediction_per_dataset",
    "latest_predictions",
    "monitoring_summary",
    "production_model_history",
    "stale_model_predictions",
    "summary_by_hour",
    "summary_by_model_version",
]

_COUNTS = ["total_count", "successful_count", "failed_count", "success_rate"]


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the whole log: volume, success, confidence, latency, grades and model versions."""
    overall = summary.overall_summary(read_prediction_log(spark, data_dir))
    return overall.select(*_COUNTS, *summary.measure_names(), "model_versions")


def latest_predictions(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the latest log records, oldest first. ``limit`` must be between 1 and 1000."""
    prediction_cols = [
        "prediction_id",
        "logged_at",
        "prediction",
        "confidence",
        "model_name",
        "model_version",
    ]
    log = read_prediction_log(spark, data_dir)
    return summary.get_log_tail(
        log.select(*prediction_cols, "latency_seconds", "success", "error_message"),
        limit,
    )


def summary_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each UTC hour with traffic, and report the gaps between them."""
    hourly = summary.hourly_summary(read_prediction_log(spark, data_dir))
    return hourly.select(
        "window_start", *_COUNTS, *summary.measure_names(), "silent_hours_before"
    )


def summary_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize served predictions by day and model version, e.g. to monitor a rollout."""
    return summary.daily_version_summary(
        read_prediction_log(spark, data_dir)
    ).selectExpr(
        "log_date",
        "model_name",
        "model_version",
        "total_count AS prediction_count",
        "traffic_share",
        "dataset_count",
        *summary.measure_names(),
    )


def summarize_batches(
    spark: SparkSession, batches: Mapping[str, DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Merge named log batches into the stored totals and return the cumulative summary per day."""
    totals = DailyTotals(Outputs(spark, output_dir))
    for batch_name, batch_df in batches.items():
        totals.absorb(batch_df, batch_name)
    return totals.running_summary()


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by error message to help diagnose a failure-rate alert."""
    return summary.failures_by_reason(read_prediction_log(spark, data_dir))


def latest_prediction_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's latest grade and whether it is a downgrade, ignoring duplicates."""
    return summary.latest_grades(
        read_prediction_log(spark, data_dir), "dataset_id", QUALITY_SCHEMA
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily dataset count, median latency and tail latency (which the mean hides)."""
    return summary.estimate_latency(
        read_prediction_log(spark, data_dir), [summary.log_date()]
    )


def production_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period and traffic metrics of each production record."""
    promotions = read_table(spark, data_dir, "model_promotions")
    return promotion.promotion_history(read_prediction_log(spark, data_dir), promotions)


def stale_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions served by a model that was not active at the time, ignoring duplicates."""
    promotions = read_table(spark, data_dir, "model_promotions")
    return promotion.stale_predictions(read_prediction_log(spark, data_dir), promotions)
