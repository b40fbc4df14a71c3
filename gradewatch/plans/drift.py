"""Jobs that measure drift between production inputs and labelled reference records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewatch.functions.times import as_instant, utc_midnight
from gradewatch.operators import drift
from gradewatch.operators.drift import Baseline
from gradewatch.operators.summary import log_date
from gradewatch.schema import QUALITY_SCHEMA
from gradewatch.session import materialize
from gradewatch.settings import DEFAULTS, Settings
from gradewatch.sources.baselines import load_baseline
from gradewatch.sources.prediction_log import read_prediction_log
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

__all__ = [
    "drift_bin_counts",
    "drift_by_dataset",
    "drift_by_model_version",
    "drift_report",
    "drift_report_approx",
    "drift_trailing_week",
    "predicted_class_drift",
    "production_features",
    "reference_bin_edges",
    "table_drift",
]

FEATURES = QUALITY_SCHEMA.feature_names
ORDER_LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")

_COUNTS = ["reference_count", "production_count"]
_MEANS = ["reference_mean", "production_mean"]
_VERDICT = ["normalized_mean_difference", "psi", "status"]


def read_reference(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the reference rows with complete features, including out-of-range values."""
    records_df = read_table(spark, data_dir, settings.drift.reference_table)
    return drift.filter_complete_rows(records_df, FEATURES)


def read_baseline(spark: SparkSession, data_dir: str, settings: Settings) -> Baseline:
    """Load the baseline from ``drift.baseline_dir`` if set, or fit one on the reference table."""
    if settings.drift.baseline_dir:
        return load_baseline(
            Outputs(spark, settings.drift.baseline_dir), FEATURES, settings.drift
        )
    return Baseline.fit(
        read_reference(spark, data_dir, settings), FEATURES, settings.drift
    )


def _read_production_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.extract_production_inputs(
        read_prediction_log(spark, data_dir), FEATURES
    )


def compute_daily_drift_status(baseline: Baseline, log_df: DataFrame) -> DataFrame:
    """Return the row count, max PSI and ``drift_status`` per ``log_date`` with production rows."""
    drift_df = baseline.measure(
        drift.extract_production_inputs(log_df, FEATURES), ["log_date"]
    )
    daily_status_df = drift_df.groupBy("log_date", "production_count").agg(
        *drift.overall_drift_aggregates()
    )
    return daily_status_df.withColumnRenamed("overall_status", "drift_status")


def save_drift_report(
    baseline: Baseline, log_df: DataFrame, outputs: Outputs
) -> DataFrame:
    """Overwrite ``drift_report`` with the report for ``log_df`` and return the saved report."""
    report_df = drift.build_drift_report(
        baseline.measure(drift.extract_production_inputs(log_df, FEATURES))
    )
    return outputs.json("drift_report").replace(report_df).read()


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure each feature's drift over the full prediction log and save the report as JSON.

    Returns one row per feature, or a single INSUFFICIENT_DATA row if production has too few rows.
    """
    baseline = read_baseline(spark, data_dir, settings)
    log_df = read_prediction_log(spark, data_dir)
    report_df = save_drift_report(baseline, log_df, Outputs(spark, output_dir))
    return report_df.select("*", F.inline_outer("features")).select(
        "feature_name", *_COUNTS, *_MEANS, "reference_std", *_VERDICT, "overall_status"
    )


def production_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the complete feature rows of successful predictions, which drift is measured on."""
    feature_exprs = [f"double({name}) AS {name}" for name in FEATURES]
    return _read_production_inputs(spark, data_dir).selectExpr(
        "prediction_id", "logged_at", *feature_exprs
    )


def reference_bin_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute and save each feature's quantile bin edges, to be loaded with ``cuts_from_edges``."""
    cuts_df = drift.compute_exact_cuts(
        read_reference(spark, data_dir), FEATURES, settings.drift.bin_count
    )
    edges_df = materialize(drift.bin_edges(cuts_df, FEATURES))
    if edges_df.isEmpty():
        raise ValueError(drift.EMPTY_REFERENCE_MESSAGE)
    Outputs(spark, output_dir).table("bin_edges").replace(edges_df)
    return edges_df


def drift_bin_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reference and production histograms with each bin's contribution to the PSI."""
    production_df = _read_production_inputs(spark, data_dir)
    if production_df.isEmpty():
        raise ValueError("the log has no successful prediction with complete inputs")
    return drift.bin_contributions(
        read_baseline(spark, data_dir, settings).measure(production_df)
    )


def drift_by_model_version(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift separately for the traffic of each model version."""
    model_keys = ["model_name", "model_version"]
    drift_df = read_baseline(spark, data_dir, settings).measure(
        _read_production_inputs(spark, data_dir), model_keys
    )
    return drift_df.select(
        *model_keys, "feature_name", "production_count", "production_mean", *_VERDICT
    )


def drift_trailing_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each feature's drift over a rolling seven-day window to show when it began."""
    baseline = read_baseline(spark, data_dir, settings)
    production_df = _read_production_inputs(spark, data_dir).withColumn(
        "log_date", log_date()
    )
    daily_histograms_df = baseline.bins.histograms(
        production_df, "production", ["log_date"]
    )
    rolling_drift_df = baseline.compare(
        drift.rolling_histograms(daily_histograms_df, baseline.bins, "log_date", days=7)
    )
    previous_status = F.lag("status").over(
        Window.partitionBy("column_no").orderBy("log_date")
    )
    output_columns = ["log_date", "feature_name", "production_count", "psi", "status"]
    return rolling_drift_df.select(
        *output_columns, previous_status.alias("previous_status")
    )


def drift_by_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each dataset's production inputs with its own labelled reference records."""
    reference_df = read_reference(spark, data_dir, settings)
    production_df = _read_production_inputs(spark, data_dir)
    return drift.compute_drift_by_group(
        reference_df, production_df, FEATURES, "dataset_id", settings.drift
    )


def drift_report_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift with bin edges from a single-pass quantile sketch. Bin counts are exact."""
    reference_df = read_reference(spark, data_dir, settings)
    cuts_df = materialize(
        drift.compute_approximate_cuts(reference_df, FEATURES, settings.drift.bin_count)
    )
    baseline = Baseline.fit(reference_df, FEATURES, settings.drift, cuts_df)
    drift_df = baseline.measure(_read_production_inputs(spark, data_dir)).join(
        F.broadcast(cuts_df), "column_no"
    )
    return drift_df.selectExpr(
        "feature_name", *_COUNTS, "quantiles AS deciles", "psi", "status"
    )


def predicted_class_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each day's predicted class distribution with the training label distribution."""
    records_df = read_table(spark, data_dir, "quality_records")
    predictions_df = read_prediction_log(spark, data_dir).filter("success")
    daily_drift_df = drift.label_drift(
        records_df, predictions_df, [log_date()], settings.drift
    )
    share_columns = QUALITY_SCHEMA.per_label("{}_share").values()
    share_exprs = [
        f"production_bins[{i}] / production_count AS {name}"
        for i, name in enumerate(share_columns)
    ]
    return daily_drift_df.selectExpr(
        "log_date", "production_count", *share_exprs, "psi", "status"
    )


def table_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    table: str = "lineitem",
    features: Sequence[str] = ORDER_LINE_MEASURES,
    time_column: str = "l_shipdate",
    boundary: str = "1998-07-01",
) -> DataFrame:
    """Measure drift in any table between rows before a UTC date and rows on or after it.

    Returns an empty DataFrame if too few rows fall on or after ``boundary``.
    """
    complete_df = drift.filter_complete_rows(
        read_table(spark, data_dir, table), features
    )
    is_before_boundary = as_instant(complete_df.schema[time_column]) < utc_midnight(
        boundary
    )
    baseline = Baseline.fit(
        complete_df.filter(is_before_boundary), features, settings.drift
    )
    drift_df = baseline.measure(complete_df.filter(~is_before_boundary))
    return drift_df.filter(
        f"production_count >= {settings.drift.minimum_rows}"
    ).selectExpr(
        "feature_name",
        "size(reference_bins) AS bin_count",
        *_COUNTS,
        *_MEANS,
        *_VERDICT,
    )
