"""Validation jobs for the labelled records in ``quality_records``."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.operators import validation
from gradewatch.operators.split import split_by_id
from gradewatch.schema import QUALITY_SCHEMA
from gradewatch.settings import DEFAULTS, Settings
from gradewatch.sources.tables import read_table

__all__ = [
    "check_labels",
    "check_training_inputs",
    "duplicate_quality_records",
    "invalid_quality_records",
    "validate_quality_records",
    "validate_records_by_dataset",
]


def invalid_quality_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each range or label rule violation with the offending value."""
    return validation.list_violations(
        read_table(spark, data_dir, "quality_records"), "record_id"
    )


def duplicate_quality_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that duplicate the features and label of an earlier record."""
    records_df = read_table(spark, data_dir, "quality_records")
    return validation.find_duplicate_records(
        records_df, "record_id", QUALITY_SCHEMA.columns
    )


def check_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per label, and flag unknown labels and missing classes."""
    return validation.label_distribution(read_table(spark, data_dir, "quality_records"))


def validate_quality_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a table-level validation report with violation counts, class counts and error codes."""
    records_df = read_table(spark, data_dir, "quality_records")
    return validation.validation_reports(records_df, settings.validation.minimum_rows)


def validate_records_by_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a validation report per dataset to trace invalid records to their source."""
    records_df = read_table(spark, data_dir, "quality_records")
    reports_df = validation.validation_reports(
        records_df, settings.validation.minimum_rows, ["dataset_id"]
    )
    return reports_df.drop(
        "unknown_label_count", *QUALITY_SCHEMA.count_columns.values()
    )


def check_training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each split has rows, complete and finite features, and a usable target."""
    records_df = read_table(spark, data_dir, "quality_records")
    return validation.validate_splits(
        records_df.withColumn("split_name", split_by_id("record_id"))
    )
