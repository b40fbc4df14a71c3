"""Jobs that evaluate candidate runs using their predictions in ``holdout_predictions``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators import evaluation, holdout, promotion
from gradewatch.operators.holdout import EVALUATION_KEY
from gradewatch.operators.ordering import with_row_number
from gradewatch.operators.ranking import candidate_order
from gradewatch.plans.steps import TIMINGS, save_evaluation
from gradewatch.schema import VALIDATION
from gradewatch.session import materialize
from gradewatch.settings import DEFAULTS, Settings
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

__all__ = [
    "accuracy_by_confidence",
    "check_evaluation_input",
    "compare_candidate_runs",
    "compare_run_pairs",
    "confusion_matrix",
    "evaluate_classifiers",
    "evaluation_by_dataset",
    "metrics_by_class",
    "promote_champion",
]

_HEADLINE_METRICS = ["accuracy", "f1_macro", "poor_recall"]
_IS_VALIDATION = f"split_name = '{VALIDATION}'"


def _read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def _read_candidate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_runs")


def check_evaluation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's holdout predictions are complete and contain only known labels."""
    return holdout.check_holdout_inputs(
        _read_holdout_predictions(spark, data_dir),
        _read_candidate_runs(spark, data_dir),
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a confusion matrix for each run and split with known labels, and save them as CSV."""
    counts = materialize(
        holdout.confusion_counts_by_run(_read_holdout_predictions(spark, data_dir))
    )
    formatted_matrix = evaluation.format_confusion_matrix(counts, EVALUATION_KEY)
    Outputs(spark, output_dir).csv("confusion_matrix").replace(formatted_matrix)
    return evaluation.confusion_matrix_rows(counts, EVALUATION_KEY)


def metrics_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support for runs and splits with known labels."""
    counts = holdout.confusion_counts_by_run(_read_holdout_predictions(spark, data_dir))
    return counts.select(*EVALUATION_KEY, F.inline(evaluation.class_metrics()))


def evaluate_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each run and split against the quality gate's metric thresholds.

    The saved JSON also includes per-class metrics and each unmet threshold with its observed value.
    """
    counts = holdout.confusion_counts_by_run(_read_holdout_predictions(spark, data_dir))
    results = evaluation.evaluate(counts, settings.gate)
    saved = Outputs(spark, output_dir).json("evaluations").replace(results)
    output_cols = [
        "prediction_count",
        *evaluation.metric_names(),
        "rejection_reasons",
        "status",
    ]
    return saved.read().select(*EVALUATION_KEY, *output_cols)


def compare_candidate_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the runs of each experiment on validation data, and save the ranking as CSV."""
    counts = holdout.confusion_counts_by_run(
        _read_holdout_predictions(spark, data_dir).filter(_IS_VALIDATION)
    )
    results = evaluation.evaluate(counts.filter("usable"), settings.gate)
    output_cols = ["model_name", "model_version", "passed", *_HEADLINE_METRICS]
    runs = _read_candidate_runs(spark, data_dir).join(results, "run_id")
    runs = materialize(runs.select("run_id", "experiment_id", *output_cols, *TIMINGS))
    ranked = with_row_number(
        runs, [candidate_order("run_id")], by=["experiment_id"], name="place"
    )
    comparison = ranked.selectExpr(
        "run_id",
        "experiment_id",
        "int(place) AS candidate_rank",
        *output_cols,
        *TIMINGS,
    )
    Outputs(spark, output_dir).csv("comparison_table").replace(comparison)
    return comparison.drop(*TIMINGS)


def compare_run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's runs pairwise on their shared validation records."""
    validation = _read_holdout_predictions(spark, data_dir).filter(_IS_VALIDATION)
    return holdout.head_to_head(validation, _read_candidate_runs(spark, data_dir))


def evaluation_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics by model name and dataset."""
    records = read_table(spark, data_dir, "quality_records")
    metrics = holdout.metrics_by_segment(
        _read_holdout_predictions(spark, data_dir),
        _read_candidate_runs(spark, data_dir),
        records,
        "dataset_id",
    )
    return metrics.select(
        "model_name",
        "dataset_id",
        "prediction_count",
        "record_count",
        *_HEADLINE_METRICS,
    )


def accuracy_by_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's accuracy per confidence band, as defined by the alert thresholds."""
    predictions = _read_holdout_predictions(spark, data_dir)
    runs = _read_candidate_runs(spark, data_dir)
    return holdout.accuracy_by_confidence_band(predictions, runs, settings.alerts)


def promote_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select each experiment's champion on validation data and promote it if it passes on test.

    Saves each champion's test metrics, confusion matrix and any rejection reason, and upserts
    one ACTIVE record per promoted experiment into ``production_records``.
    """
    outputs = Outputs(spark, output_dir)
    counts = holdout.confusion_counts_by_run(_read_holdout_predictions(spark, data_dir))
    gates = settings.gate, settings.promotion_gate
    decisions = materialize(
        promotion.judge_champions(_read_candidate_runs(spark, data_dir), counts, *gates)
    )
    decision_cols = ["outcome", "run_id", "model_name", "model_version"]
    champions = decisions.filter("champion_selected")
    save_evaluation(
        champions,
        [*decision_cols, "reason"],
        outputs.folder("test"),
        by=["experiment_id"],
    )
    records = promotion.production_records(decisions)
    outputs.json("production_records").upsert(
        records, ["experiment_id"], replacing=decisions
    )
    return decisions.select("experiment_id", *decision_cols, *_HEADLINE_METRICS)
