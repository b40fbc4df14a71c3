"""Data quality profiling jobs for the warehouse tables: line items, orders and events."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions.json_text import is_json_object
from gradewatch.functions.numeric import is_whole
from gradewatch.functions.times import as_instant, next_midnight, utc_date, utc_midnight
from gradewatch.operators import scoring
from gradewatch.operators.log_records import to_table_records
from gradewatch.operators.profile import (
    Expectations,
    ForeignKey,
    estimate_profile,
    profile,
)
from gradewatch.plans.drift import ORDER_LINE_MEASURES
from gradewatch.session import run_concurrently, create_small_df
from gradewatch.sources import layouts
from gradewatch.sources.models import read_production_model
from gradewatch.sources.prediction_log import PredictionLog
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

__all__ = [
    "profile_and_score_tables",
    "profile_events_by_day",
    "profile_table",
    "profile_table_approx",
]

# Per table: primary key, time column, foreign key, parent table and parent key.
_TABLES = {
    "lineitem": (
        ("l_orderkey", "l_linenumber"),
        "l_shipdate",
        "l_orderkey",
        "orders",
        "o_orderkey",
    ),
    "orders": (("o_orderkey",), "o_orderdate", "o_custkey", "customer", "c_custkey"),
    "events": (("event_id",), "ts", "user_id", "customer", "c_custkey"),
}

# UTC snapshot date of each table. Freshness is measured as of the start of that day.
SNAPSHOT_DATES = {
    "lineitem": "2002-01-01",
    "orders": "2002-01-01",
    "events": "2024-01-31",
}

# Column types that differed in the previous lineitem schema. None means the column did not exist.
_EARLIER_ORDER_LINE_TYPES = {
    "l_quantity": "bigint",
    "l_tax": None,
    "l_comment": "string",
}


def _build_expectations(spark: SparkSession, data_dir: str, name: str) -> Expectations:
    primary_key, time_column, foreign_key, parent_table, parent_key = _TABLES[name]
    parent_keys_df = read_table(spark, data_dir, parent_table).select(parent_key)
    return Expectations(
        primary_key, time_column, ForeignKey([foreign_key], parent_keys_df)
    )


def _compute_quality_metrics(
    df: DataFrame, expectations: Expectations, snapshot_date: str
) -> DataFrame:
    metrics_df = profile(df, expectations, utc_midnight(snapshot_date))
    return metrics_df.fillna({"freshness_delay_hours": 0.0})


def _build_previous_dtypes(
    df: DataFrame, changes: Mapping[str, str | None]
) -> dict[str, str]:
    return {
        name: dtype for name, dtype in {**dict(df.dtypes), **changes}.items() if dtype
    }


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten data quality metrics for ``lineitem``, expecting integer quantities."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    expectations = replace(
        _build_expectations(spark, data_dir, "lineitem"),
        type_checks={"l_quantity": is_whole},
        baseline=_build_previous_dtypes(lineitem_df, _EARLIER_ORDER_LINE_TYPES),
    )
    return _compute_quality_metrics(
        lineitem_df, expectations, SNAPSHOT_DATES["lineitem"]
    )


def profile_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily batch of events as of end of day, expecting JSON objects in ``props``."""
    events_df = read_table(spark, data_dir, "events")
    dated_df = events_df.withColumn(
        "event_date", utc_date(as_instant(events_df.schema["ts"]))
    )
    expectations = replace(
        _build_expectations(spark, data_dir, "events"),
        type_checks={"props": is_json_object},
    )
    daily_metrics_df = profile(
        dated_df, expectations, next_midnight("event_date"), ["event_date"]
    )
    return daily_metrics_df.drop("column_count", "schema_change_count")


def profile_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the expensive ``lineitem`` metrics: outliers and primary key uniqueness."""
    primary_key, *_ = _TABLES["lineitem"]
    return estimate_profile(
        read_table(spark, data_dir, "lineitem"), ORDER_LINE_MEASURES, primary_key
    )


def profile_and_score_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the warehouse tables and score each profile with the production model.

    Each profile is submitted as a scoring request, so it gets the usual validation and logging.
    """
    model = read_production_model(spark, data_dir)

    def collect_profile(name: str) -> dict:
        df = read_table(spark, data_dir, name)
        expectations = _build_expectations(spark, data_dir, name)
        metrics_row = _compute_quality_metrics(
            df, expectations, SNAPSHOT_DATES[name]
        ).first()
        return {"table_name": name, "profile": metrics_row.asDict()}

    profiles_df = create_small_df(
        spark,
        run_concurrently(spark, [partial(collect_profile, name) for name in _TABLES]),
        f"table_name string, profile struct<{layouts.FEATURES_DDL}>",
    )
    requests_df = profiles_df.withColumns(_build_request_columns("profile"))
    scored_df = scoring.with_latency(scoring.score_requests(requests_df, model))
    PredictionLog(Outputs(spark, output_dir)).append(
        to_table_records(scored_df.drop("profile"))
    )
    return scored_df.select("table_name", "profile.*", "prediction", "confidence")


def _build_request_columns(features: str) -> dict[str, Column]:
    return {
        "request_id": F.xxhash64("table_name", F.current_timestamp()),
        "received_at": F.current_timestamp(),
        "body": F.to_json(features),
    }
