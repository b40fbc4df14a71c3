"""Jobs that split, impute and scale data for training."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.rules import is_trainable
from gradewatch.operators import validation
from gradewatch.operators.preprocess import Preprocessor, fit_preprocessors
from gradewatch.operators.split import (
    SplitResult,
    Strata,
    exact_split,
    number_duplicates,
    split_by_id,
)
from gradewatch.operators.training_set import with_balanced_weights
from gradewatch.schema import QUALITY_SCHEMA, TRAIN
from gradewatch.session import run_concurrently, materialize
from gradewatch.settings import (
    DEFAULTS,
    EXACT_STRATEGIES,
    PreprocessingSettings,
    Settings,
)
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

__all__ = [
    "balanced_class_weights",
    "fit_preprocessor",
    "fit_preprocessor_approx",
    "prepare_training_data",
    "split_random",
    "split_stratified",
    "summarize_splits",
    "transform_features",
]

_IS_TRAIN = f"split_name = '{TRAIN}'"


def read_assigned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all labelled records and derive ``split_name`` from each record ID."""
    records = read_table(spark, data_dir, "quality_records")
    split_name = split_by_id("record_id").alias("split_name")
    return records.select("record_id", split_name, *QUALITY_SCHEMA.columns)


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build scaled train, validation and test splits of exact sizes from raw labelled records.

    Invalid records are written to ``quarantine`` with their rejection reasons. The valid records
    must meet the minimum row count and cover every label. Saves ``splits``, the ``preprocessor``
    (fitted on the train split only) and a ``preparation_report``. Returns the splits.
    """
    outputs = Outputs(spark, output_dir)
    records = read_table(spark, data_dir, "quality_records")
    validation.require_columns(records, QUALITY_SCHEMA)
    valid_records = records.filter(is_trainable(QUALITY_SCHEMA))
    invalid_records = validation.find_untrainable_records(records)
    _, label_strata = run_concurrently(
        spark,
        [
            partial(outputs.table("quarantine").replace, invalid_records),
            partial(
                Strata.of, valid_records, QUALITY_SCHEMA.label, QUALITY_SCHEMA.labels
            ),
        ],
    )

    split = _split_records(valid_records, label_strata, settings)
    features = QUALITY_SCHEMA.feature_names
    assigned = materialize(
        split.rows.select("record_id", "split_name", QUALITY_SCHEMA.label, *features)
    )
    train = assigned.filter(_IS_TRAIN)
    preprocessor = Preprocessor.fit(
        train, features, settings.preprocessing, split.sizes[TRAIN]
    )
    scaled = preprocessor.transform(assigned)
    splits = outputs.table("splits", ["split_name"]).replace(scaled).read()

    summary = split.summarize(splits, QUALITY_SCHEMA.label)
    outputs.json("preprocessor").replace(preprocessor.to_table(spark))
    report = _build_preparation_report(summary, f"{data_dir}/quality_records", settings)
    outputs.json("preparation_report").replace(report)
    return splits


def _split_records(
    usable: DataFrame, labels: Strata, settings: Settings
) -> SplitResult:
    class_counts = dict(labels.sizes.select("_stratum", "rows").collect())
    validation.require_minimum_class_counts(
        class_counts, settings.validation.minimum_rows
    )
    strata = labels if settings.split.stratify else Strata.single(labels.row_count)
    return exact_split(usable, ["record_id"], strata, settings.split)


def _build_preparation_report(
    summary: DataFrame, source: str, settings: Settings
) -> DataFrame:
    return summary.agg(
        F.lit(source).alias("source"),
        F.lit(QUALITY_SCHEMA.label).alias("target_column"),
        F.lit(settings.split.seed).alias("seed"),
        F.lit(settings.split.stratify).alias("stratified"),
        F.sum("row_count").alias("row_count"),
        F.lit(len(QUALITY_SCHEMA.features)).alias("feature_count"),
        sql.string_array(QUALITY_SCHEMA.feature_names).alias("feature_names"),
        F.sort_array(F.collect_list(F.struct("*"))).alias("splits"),
    )


def summarize_splits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the class distribution of each split without writing any output."""
    valid_records = read_table(spark, data_dir, "quality_records").filter(
        is_trainable(QUALITY_SCHEMA)
    )
    split = _split_records(
        valid_records,
        Strata.of(valid_records, QUALITY_SCHEMA.label, QUALITY_SCHEMA.labels),
        settings,
    )
    class_distribution = split.summarize(split.rows, QUALITY_SCHEMA.label).selectExpr(
        "split_name", "row_count AS split_count", "explode(class_distribution) AS class"
    )
    return class_distribution.selectExpr(
        "split_name",
        "class.label AS quality_label",
        "class.row_count AS record_count",
        "split_count",
        "class.row_count / split_count AS share",
    )


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split ``lineitem``, which has no unique key, stratifying by return flag.

    Saves the full rows partitioned by split, plus each split's row count and class distribution.
    """
    outputs = Outputs(spark, output_dir)
    line_items = read_table(spark, data_dir, "lineitem")
    numbered = materialize(number_duplicates(line_items))
    split = exact_split(
        numbered,
        numbered.columns,
        Strata.of(line_items, "l_returnflag"),
        settings.split,
    )
    splits = (
        outputs.table("splits", ["split_name"])
        .replace(split.rows.drop("copy_no"))
        .read()
    )
    outputs.json("split_summary").replace(split.summarize(splits, "l_returnflag"))
    output_cols = (
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "l_returnflag",
        "split_name",
    )
    return splits.select(*output_cols)


def split_random(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split all labelled records into sets of exact sizes, without stratification."""
    records = read_table(spark, data_dir, "quality_records").select(
        "record_id", QUALITY_SCHEMA.label
    )
    split = exact_split(
        records, ["record_id"], Strata.single(records.count()), settings.split
    )
    split.check(dict(split.rows.groupBy("split_name").count().collect()))
    return split.rows


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit imputation and scaling on the train split for each exact strategy, and save the results.

    Load the rows for a single strategy with ``Preprocessor.from_table``.
    """
    train = read_assigned_records(spark, data_dir).filter(_IS_TRAIN)
    preprocessors = fit_preprocessors(
        train, QUALITY_SCHEMA.feature_names, EXACT_STRATEGIES
    )
    fitted_params = reduce(
        DataFrame.union,
        [preprocessor.to_table(spark) for preprocessor in preprocessors],
    )
    saved = (
        Outputs(spark, output_dir)
        .json("preprocessors")
        .replace(fitted_params.coalesce(1))
    )
    return saved.read().drop("observed_count")


def fit_preprocessor_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit median imputation and scaling in a single pass, using approximate medians."""
    train = read_assigned_records(spark, data_dir).filter(_IS_TRAIN)
    approx_settings = PreprocessingSettings(strategy="approximate_median")
    return (
        Preprocessor.fit(train, QUALITY_SCHEMA.feature_names, approx_settings)
        .to_table(spark)
        .drop("strategy")
    )


def transform_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute and standardize every record using statistics from the train split only."""
    records = read_assigned_records(spark, data_dir)
    train = records.filter(_IS_TRAIN)
    return Preprocessor.fit(
        train, QUALITY_SCHEMA.feature_names, settings.preprocessing
    ).transform(records)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training record by inverse class frequency to balance the classes."""
    train = (
        read_assigned_records(spark, data_dir)
        .filter(_IS_TRAIN)
        .filter(is_trainable(QUALITY_SCHEMA))
    )
    return with_balanced_weights(train).select(
        "record_id", QUALITY_SCHEMA.label, "class_count", "weight"
    )
