"""Operational summaries of the prediction log.

The log is first aggregated into *totals*, which are additive across groups, batches and days. Rates
and means are derived from the totals in the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.numeric import safe_divide
from gradewatch.functions.rules import label_index
from gradewatch.functions.times import HOUR_SECONDS, utc_date, utc_hour
from gradewatch.operators.ordering import get_latest_rows
from gradewatch.schema import QUALITY_SCHEMA, RecordSchema

LOG_ORDER = ("logged_at", "prediction_id")
MAXIMUM_LISTED_PREDICTIONS = 1000

# The relative rank error of a latency percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# 2 ** 14 HyperLogLog registers estimate a distinct count with a standard error under 1%.
_DISTINCT_SKETCH_BITS = 14


def log_date() -> Column:
    """Return the UTC date of a log row as a grouping key."""
    return utc_date("logged_at").alias("log_date")


def log_hour() -> Column:
    """Return the start of a log row's UTC hour as a grouping key."""
    return utc_hour("logged_at").alias("window_start")


def _totals_sql(schema: RecordSchema) -> dict[str, str]:
    grade_counts = {
        sql.quoted(name): f"count_if(success AND prediction = {sql.string(label)})"
        for label, name in schema.count_columns.items()
    }
    return {
        "total_count": "count(*)",
        "failed_count": "count_if(NOT success)",
        "confidence_count": "count(if(success, confidence, NULL))",
        "confidence_sum": "sum(if(success, confidence, NULL))",
        "latency_sum": "sum(latency_seconds)",
        **grade_counts,
    }


def totals(
    log: DataFrame,
    by: Sequence[Column | str] = (),
    schema: RecordSchema = QUALITY_SCHEMA,
) -> DataFrame:
    """Aggregate log rows into totals per group. ``log`` may be a streaming DataFrame."""
    return log.groupBy(*by).agg(
        *[F.expr(f"{v} AS {k}") for k, v in _totals_sql(schema).items()]
    )


def rollup_aggregates(schema: RecordSchema = QUALITY_SCHEMA) -> list[Column]:
    """Return the aggregate expressions that roll up totals."""
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _totals_sql(schema)
    ]


def with_rates(totals_df: DataFrame) -> DataFrame:
    """Add rates and means. Confidence is averaged over successes, latency over all rows."""
    return totals_df.selectExpr(
        "*",
        "total_count - failed_count AS successful_count",
        "(total_count - failed_count) / greatest(total_count, 1) AS success_rate",
        "try_divide(failed_count, total_count) AS failure_rate",
        "try_divide(confidence_sum, confidence_count) AS average_confidence",
        "try_divide(latency_sum, total_count) AS average_latency_seconds",
    )


def measure_names(schema: RecordSchema = QUALITY_SCHEMA) -> list[str]:
    """Return the names of the mean and per-grade count columns common to all summaries."""
    return [
        "average_confidence",
        "average_latency_seconds",
        *schema.count_columns.values(),
    ]


def summarize(
    log: DataFrame,
    by: Sequence[Column | str] = (),
    schema: RecordSchema = QUALITY_SCHEMA,
) -> DataFrame:
    """Compute totals, rates and means for each group of log rows."""
    return with_rates(totals(log, by, schema))


def overall_summary(log: DataFrame, schema: RecordSchema = QUALITY_SCHEMA) -> DataFrame:
    """Summarize the whole log in one row, even if empty, with success counts per model version."""
    model = F.expr("if(success, model_name || ':' || model_version, NULL) AS model")
    version_count = "if(model IS NULL, NULL, struct(model, total_count AS n))"
    versions = F.expr(f"sort_array(collect_list({version_count})) AS model_versions")
    return with_rates(
        totals(log, [model], schema).agg(*rollup_aggregates(schema), versions)
    )


def strict_file_summaries(
    parsed: DataFrame, file_column: str, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Summarize parsed log lines per file; invalid files report only their ``first_bad_line``."""
    valid_totals = [
        F.expr(f"{v} FILTER (WHERE reason IS NULL) AS {k}")
        for k, v in _totals_sql(schema).items()
    ]
    first_bad_line = F.expr(
        "min(if(reason != 'BLANK', line_no, NULL)) AS first_bad_line"
    )
    summaries = with_rates(
        parsed.groupBy(file_column).agg(first_bad_line, *valid_totals)
    )
    masked_metrics = {
        name: F.expr(f"if(first_bad_line IS NULL, {sql.quoted(name)}, NULL)")
        for name in summaries.columns[2:]
    }
    return summaries.withColumns(masked_metrics)


def hourly_summary(log: DataFrame, schema: RecordSchema = QUALITY_SCHEMA) -> DataFrame:
    """Summarize each hour with traffic and count the idle hours immediately before it.

    The unpartitioned window sees one row per hour, under 9,000 a year, regardless of log size.
    """
    start = F.unix_seconds("window_start")
    gap = start - F.lag(start).over(Window.orderBy("window_start"))
    idle_hours = F.coalesce((gap / HOUR_SECONDS).cast("long") - 1, F.lit(0))
    return summarize(log, [log_hour()], schema).withColumn(
        "silent_hours_before", idle_hours
    )


def running_summary(
    daily_totals: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Compute the cumulative summary through each day. ``daily_totals`` has one row per day."""
    running_totals = [
        f"sum({name}) OVER (ORDER BY log_date) AS {name}"
        for name in _totals_sql(schema)
    ]
    return with_rates(
        daily_totals.selectExpr("log_date", "total_count AS day_count", *running_totals)
    )


def daily_version_summary(
    log: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Summarize successes per day and model version, with dataset count and traffic share."""
    successes = log.filter(
        "success AND model_name IS NOT NULL AND model_version IS NOT NULL"
    )
    model_keys = ["model_name", "model_version"]
    version_totals = (
        totals(successes, [log_date(), *model_keys, "dataset_id"], schema)
        .groupBy("log_date", *model_keys)
        .agg(*rollup_aggregates(schema), F.count("dataset_id").alias("dataset_count"))
    )
    daily_total = F.sum("total_count").over(Window.partitionBy("log_date"))
    return with_rates(version_totals).withColumn(
        "traffic_share", F.col("total_count") / daily_total
    )


def failures_by_reason(log: DataFrame) -> DataFrame:
    """Group failures by the first line of the error message; later lines hold varying details."""
    reason = F.substring_index("error_message", "\n", 1).alias("reason")
    failures = log.filter("NOT success")
    reasons = failures.groupBy(reason).agg(
        F.count("*").alias("failure_count"),
        F.count_distinct("dataset_id").alias("dataset_count"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
        F.avg("latency_seconds").alias("average_latency_seconds"),
    )
    share = safe_divide("failure_count", failures.agg(F.count("*")).scalar()).alias(
        "share"
    )
    return reasons.select(*reasons.columns[:2], share, *reasons.columns[2:])


def get_log_tail(log: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` log rows, numbered oldest first in ``list_position``."""
    if not 1 <= limit <= MAXIMUM_LISTED_PREDICTIONS:
        raise ValueError(
            f"limit must be 1 to {MAXIMUM_LISTED_PREDICTIONS}, not {limit}"
        )
    latest = log.orderBy(*map(F.desc, LOG_ORDER)).limit(limit)
    return latest.select(
        F.row_number().over(Window.orderBy(*LOG_ORDER)).alias("list_position"), "*"
    )


def latest_grades(
    log: DataFrame, key: str, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Return the prediction count, last two grades and whether the grade worsened, per ``key``."""
    successes = log.filter(F.isnotnull(key)).filter(
        "success AND prediction IS NOT NULL"
    )
    predictions = successes.select(
        key, *LOG_ORDER, "prediction", "confidence"
    ).distinct()
    counts = predictions.groupBy(key).agg(F.count("*").alias("prediction_count"))
    latest_columns = ("prediction_id", "logged_at", "prediction", "confidence")
    latest = (
        get_latest_rows(predictions, [key], LOG_ORDER, count=2)
        .groupBy(key)
        .agg(
            *[
                F.expr(f"max(if(recency = 1, {name}, NULL)) AS {name}")
                for name in latest_columns
            ],
            F.expr("max(if(recency = 2, prediction, NULL)) AS previous_prediction"),
        )
    )
    current_index, previous_index = (
        label_index(name, schema.labels)
        for name in ("prediction", "previous_prediction")
    )
    return counts.join(latest, key).withColumn(
        "worsened", F.coalesce(current_index > previous_index, F.lit(False))
    )


def estimate_latency(log: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Estimate p50, p95 and p99 latency and the distinct dataset count for each group."""
    percents = (50, 95, 99)
    fractions = [percent / 100 for percent in percents]
    dataset_sketch = F.hll_sketch_agg("dataset_id", _DISTINCT_SKETCH_BITS)
    estimates = log.groupBy(*by).agg(
        F.count("*").alias("total_count"),
        F.percentile_approx("latency_seconds", fractions, _PERCENTILE_ACCURACY).alias(
            "percentiles"
        ),
        F.hll_sketch_estimate(dataset_sketch).alias("dataset_estimate"),
    )
    percentiles = [
        F.expr(f"percentiles[{i}] AS p{percent}") for i, percent in enumerate(percents)
    ]
    return estimates.select(*estimates.columns[:-2], *percentiles, "dataset_estimate")
