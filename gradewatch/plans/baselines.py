"""Jobs that save drift baselines and measure drift against them without the reference data."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.operators import drift
from gradewatch.operators.drift import Baseline
from gradewatch.operators.joins import lookup_join
from gradewatch.plans.drift import FEATURES, read_reference
from gradewatch.plans.uploads import read_uploads
from gradewatch.session import materialize
from gradewatch.settings import DEFAULTS, Settings
from gradewatch.sources.baselines import load_baseline, save_baseline
from gradewatch.sources.prediction_log import read_prediction_log
from gradewatch.sources.store import Outputs

__all__ = [
    "drift_against_baseline",
    "drift_from_saved_baseline",
    "save_drift_baseline",
    "save_upload_baseline",
]


def save_drift_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a baseline on the reference table and save it for reuse via ``drift.baseline_dir``."""
    baseline = Baseline.fit(
        read_reference(spark, data_dir, settings), FEATURES, settings.drift
    )
    return save_baseline(baseline, Outputs(spark, output_dir))


def save_upload_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save a baseline from the uploaded files whose feature values are all finite numbers.

    Ranges, labels and extra columns are not validated. Rejected files are written to
    ``refused_reference_files`` with their reasons. Raises an error if no file is accepted.
    """
    outputs = Outputs(spark, output_dir)
    uploads = read_uploads(spark, data_dir)
    records_df = materialize(uploads.records().select("upload_id", *FEATURES))
    validation_df = materialize(uploads.reference_verdicts(records_df))
    outputs.json("refused_reference_files").replace(
        validation_df.filter("reason IS NOT NULL")
    )

    valid_files_df = validation_df.filter("reason IS NULL").select("upload_id")
    reference_df = lookup_join(records_df, valid_files_df, ["upload_id"], "left_semi")
    baseline = Baseline.fit(reference_df, FEATURES, settings.drift)
    return save_baseline(baseline, outputs, file_count=valid_files_df.count())


def drift_against_baseline(
    spark: SparkSession, data_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure prediction log drift against the baseline in ``output_dir`` and save the report.

    Does not read the reference data. Returns one row per feature, even with too few predictions.
    """
    outputs = Outputs(spark, output_dir)
    baseline = load_baseline(outputs, FEATURES, settings.drift)
    production_df = drift.extract_production_inputs(
        read_prediction_log(spark, data_dir), FEATURES
    )
    drift_df = materialize(baseline.measure(production_df))
    report_df = (
        outputs.json("drift_report").replace(drift.build_drift_report(drift_df)).read()
    )
    return drift_df.withColumn(
        "overall_status", report_df.select("overall_status").scalar()
    )


def drift_from_saved_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save a baseline from the uploaded reference files, then reload it to measure drift."""
    baseline_dir = Outputs(spark, output_dir).path
    save_upload_baseline(spark, data_dir, baseline_dir, settings)
    count_columns = ["file_count", "reference_count", "production_count"]
    return drift_against_baseline(spark, data_dir, baseline_dir, settings).select(
        "feature_name", *count_columns, "cuts", "psi", "status", "overall_status"
    )
