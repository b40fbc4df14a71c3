"""Streaming jobs that update summaries, alerts and drift metrics as predictions arrive.

Rows can arrive days late and must still be counted, so there is no watermark. The state stays
small without one: it holds a few aggregates per hour or day, regardless of log volume.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions.times import utc_date
from gradewatch.operators import alerts, drift, summary
from gradewatch.operators.drift import Baseline
from gradewatch.plans.drift import FEATURES, read_baseline
from gradewatch.session import cached
from gradewatch.settings import DEFAULTS, Settings
from gradewatch.sources.baselines import has_baseline, load_baseline, save_baseline
from gradewatch.sources.daily_totals import DailyTotals
from gradewatch.sources.store import Outputs
from gradewatch.streaming.runner import read_stream, run_stream

__all__ = [
    "stream_alerts_by_window",
    "stream_drift",
    "stream_running_summary",
    "stream_summary_by_window",
]


# The state is small, so use few partitions regardless of the session's shuffle partition count.
_STATE_PARTITIONS = 4


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "prediction_log")


def _upsert_stream_aggregates(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    outputs: Outputs,
    name: str,
) -> DataFrame:
    """Apply ``transform`` to updated groups of a streaming aggregation and upsert the results.

    When a group changes, all rows with its keys are replaced, so the write is idempotent. The keys
    must include ``log_date`` or ``window_start``; a batch rewrites only the affected days.
    """
    table = outputs.table(name, ["day"])
    day = F.col("log_date") if "log_date" in keys else utc_date("window_start")

    def upsert_batch(batch_df: DataFrame, _batch_id: str) -> None:
        with cached(batch_df):
            updates_df, changed_groups_df = (
                df.withColumn("day", day) for df in (transform(batch_df), batch_df)
            )
            table.upsert(updates_df, keys, replacing=changed_groups_df)

    run_stream(aggregates_df, outputs, name, upsert_batch, _STATE_PARTITIONS)
    return table.read().drop("day")


def stream_summary_by_window(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one summary per UTC hour and model version, including late-arriving rows."""
    keys = ["window_start", "model_name", "model_version"]
    hourly_df = summary.summarize(
        _log(spark, data_dir), [summary.log_hour(), *keys[1:]]
    )

    def select_output_columns(batch_df: DataFrame) -> DataFrame:
        outcome_columns = ["total_count", "failed_count", "success_rate"]
        return batch_df.select(*keys, *outcome_columns, *summary.measure_names())

    return _upsert_stream_aggregates(
        hourly_df,
        keys,
        select_output_columns,
        Outputs(spark, output_dir),
        "hourly_summary",
    )


def stream_alerts_by_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    window_hours: int = 3,
) -> DataFrame:
    """Maintain alerts over sliding windows with a one-hour slide interval.

    When new rows update a window, its alerts are replaced, removing any that no longer fire.
    """
    window = F.window("logged_at", f"{window_hours} hours", "1 hour")
    windowed_df = summary.summarize(_log(spark, data_dir), [window])
    keyed_df = windowed_df.withColumn("window_start", F.col("window.start"))
    keys = ["window_start"]
    evaluate_alerts = partial(alerts.fired_alerts, by=keys, thresholds=settings.alerts)
    return _upsert_stream_aggregates(
        keyed_df, keys, evaluate_alerts, Outputs(spark, output_dir), "window_alerts"
    )


def stream_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain drift metrics per feature and UTC day against a baseline fixed on the first run."""
    outputs = Outputs(spark, output_dir)
    keys = ["log_date", "feature_name"]
    baseline = _get_or_create_baseline(spark, data_dir, outputs, settings)
    log_df = _log(spark, data_dir).withColumn("log_date", summary.log_date())
    inputs_df = drift.extract_production_inputs(log_df, FEATURES)
    daily_histograms_df = baseline.bins.histograms(
        inputs_df, "production", ["log_date"]
    )

    def compute_drift(batch_df: DataFrame) -> DataFrame:
        drift_df = baseline.compare(batch_df.drop("feature_name"))
        return drift_df.select(
            *keys, "production_count", "production_mean", "psi", "status"
        )

    keyed_df = daily_histograms_df.select("*", drift.feature_name(FEATURES))
    return _upsert_stream_aggregates(
        keyed_df, keys, compute_drift, outputs, "daily_drift"
    )


def _get_or_create_baseline(
    spark: SparkSession, data_dir: str, outputs: Outputs, settings: Settings
) -> Baseline:
    """Load the baseline, creating it on the first run. The stream's counts depend on its bins."""
    baseline_dir = outputs.folder("checkpoints/daily_drift_baseline")
    if not has_baseline(baseline_dir):
        save_baseline(read_baseline(spark, data_dir, settings), baseline_dir)
    return load_baseline(baseline_dir, FEATURES, settings.drift)


def stream_running_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new log files into the stored totals and return the cumulative summary per day."""
    outputs = Outputs(spark, output_dir)
    totals = DailyTotals(outputs)
    run_stream(_log(spark, data_dir), outputs, "daily_totals", totals.absorb)
    return totals.running_summary()
