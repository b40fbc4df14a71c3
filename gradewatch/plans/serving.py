"""Lifecycle jobs for the production model: evaluation, promotion, scoring and monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions.numeric import round_for_comparison
from gradewatch.functions.rules import is_trainable
from gradewatch.functions.times import utc_week
from gradewatch.operators.evaluation import (
    COUNTS_SCHEMA,
    compute_confusion_counts,
    evaluate,
    metric_names,
    reviewed_confusion_counts,
)
from gradewatch.operators.promotion import PROMOTION_ORDER, production_records
from gradewatch.operators.ranking import champions, ranked_shortlist
from gradewatch.operators.scoring import Model, predict_with_models
from gradewatch.plans import steps
from gradewatch.plans.alerts import monitor
from gradewatch.plans.drift import read_baseline
from gradewatch.plans.scoring import grade_and_log
from gradewatch.schema import QUALITY_SCHEMA
from gradewatch.session import materialize, create_small_df
from gradewatch.settings import DEFAULTS, Gate, Settings
from gradewatch.sources import models
from gradewatch.sources.prediction_log import PredictionLog, read_prediction_log
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

__all__ = [
    "evaluate_served_predictions",
    "promote_and_serve",
    "promote_reviewed_champion",
    "score_and_monitor_requests",
]

_IDENTITY = ["promotion_id", "model_name", "model_version"]
_SEVERITY_COLUMNS = {
    "PREDICTION_FAILURE_RATE": "failure_severity",
    "LOW_CONFIDENCE": "confidence_severity",
    "HIGH_LATENCY": "latency_severity",
    "DATA_DRIFT": "drift_severity",
}


def evaluate_served_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each model version against the quality gate per week, using reviewer labels.

    Weeks with too few reviewed predictions still report metrics, with status INSUFFICIENT_DATA.
    """
    group_keys = ["week_start", "model_name", "model_version"]
    log_df = read_prediction_log(spark, data_dir).filter(
        "success AND prediction IS NOT NULL"
    )
    served_df = log_df.withColumn("week_start", utc_week("logged_at"))
    counts_df = reviewed_confusion_counts(
        served_df, read_table(spark, data_dir, "reviewed_records"), group_keys
    )
    return evaluate(counts_df, settings.promotion_gate).selectExpr(
        *group_keys,
        "served_count AS prediction_count",
        "prediction_count AS reviewed_count",
        "accuracy",
        "f1_macro",
        "poor_recall",
        f"""CASE WHEN prediction_count < {settings.validation.minimum_rows} THEN 'INSUFFICIENT_DATA'
                 WHEN passed THEN 'PASSED' ELSE 'FAILED' END AS status""",
    )


def _rank_stored_models(
    candidates: dict[int, Model], validation: DataFrame, gate: Gate
) -> DataFrame:
    """Rank the stored models by validation results, breaking ties in favour of the newer model."""
    predictions_df = predict_with_models(
        validation, candidates.items(), "promotion_id", [QUALITY_SCHEMA.label]
    )
    counts_by_id = {
        row[0]: row.asDict()
        for row in compute_confusion_counts(predictions_df, ["promotion_id"]).collect()
    }
    rows = [
        dict(zip(_IDENTITY, (promotion_id, model.name, model.version)))
        | counts_by_id.get(promotion_id, {"usable": False})
        for promotion_id, model in candidates.items()
    ]
    schema = (
        f"promotion_id bigint, model_name string, model_version string, {COUNTS_SCHEMA}"
    )
    metrics_df = evaluate(create_small_df(validation.sparkSession, rows, schema), gate)
    sort_keys = [
        -round_for_comparison("f1_macro"),
        -round_for_comparison("poor_recall"),
        -F.col("promotion_id"),
    ]
    return materialize(
        ranked_shortlist(metrics_df, F.struct(~F.col("passed"), *sort_keys))
    )


def promote_reviewed_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank all stored models on ``reviewed_records`` and promote the best if it passes the gate.

    Records with even IDs form the validation set that selects the champion; the rest form the test
    set. Seeds ``output_dir`` with the input promotion history, writes the ranking, test metrics and
    promotion decision there, and returns the decision. A champion that this job has already
    deployed is not promoted again.
    """
    outputs = Outputs(spark, output_dir)
    models.seed_production_tables(data_dir, outputs)
    promotions_df = read_table(spark, outputs.path, "model_promotions")
    promotions = promotions_df.orderBy(*PROMOTION_ORDER).collect()
    models_by_id = {
        row.promotion_id: models.load_model_from_tables(spark, data_dir, row)
        for row in promotions
    }
    candidates = {
        promotion_id: model for promotion_id, model in models_by_id.items() if model
    }
    records_df = read_table(spark, data_dir, "reviewed_records").filter(
        is_trainable(QUALITY_SCHEMA)
    )
    validation_df, test_df = (
        records_df.filter(F.pmod("record_id", 2) == parity).select(
            *QUALITY_SCHEMA.columns
        )
        for parity in (0, 1)
    )

    ranking_df = _rank_stored_models(candidates, validation_df, settings.gate)
    comparison_columns = [
        "candidate_rank",
        *_IDENTITY,
        "passed",
        *metric_names(),
        "shortfalls",
    ]
    outputs.json("comparison").replace(ranking_df.select(*comparison_columns))
    report_df = champions(
        ranking_df, [], F.col("candidate_rank"), _IDENTITY
    ).withColumn(
        "experiment_id", F.concat(F.lit("review_of_promotion_"), "promotion_id")
    )
    champion = candidates.get(report_df.first().promotion_id)
    decisions_df = steps.evaluate_champion(
        report_df,
        champion and champion.grade(test_df),
        outputs,
        settings.promotion_gate,
    )
    decision = decisions_df.first()
    if decision.outcome == "PROMOTED":
        if promotions[-1].asDict().get("experiment_id") != decision.experiment_id:
            models.release(champion, production_records(decisions_df), outputs)
    return outputs.json("promotion_decision").replace(decisions_df).read()


def promote_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``promote_reviewed_champion``, then score pending requests with the production model.

    The model is loaded from storage, as in a standalone ``serve_requests`` run. Each request is
    logged once. Returns one response per request, with the serving model's promotion ID.
    """
    outputs = Outputs(spark, output_dir)
    promote_reviewed_champion(spark, data_dir, outputs.path, settings)
    promotion_id, model = models.read_serving_model(spark, outputs.path)
    scored_df = grade_and_log(spark, data_dir, model, outputs)
    promotion_id_expr = F.when(F.col("success"), F.lit(promotion_id).cast("long"))
    return scored_df.withColumn("promotion_id", promotion_id_expr).select(
        "request_id", "success", "prediction", "confidence", *_IDENTITY
    )


def _read_monitoring_state(stage: str, reports: Outputs) -> DataFrame:
    """Combine the summary, drift and alert reports in a directory into a single row."""
    drift_df = (
        reports.json("drift_report")
        .read()
        .select(F.struct("production_count", "max_psi"))
    )
    alerts_df = reports.json("alert_report").read()
    severities_df = alerts_df.select(
        F.map_from_arrays("alerts.category", "alerts.severity")
    )
    summary_df = reports.json("monitoring_summary").read()
    return summary_df.withColumns(
        {"drift": drift_df.scalar(), "severity": severities_df.scalar()}
    ).select(
        F.lit(stage).alias("stage"),
        "total_count",
        "failed_count",
        *QUALITY_SCHEMA.count_columns.values(),
        "average_confidence",
        "average_latency_seconds",
        "drift.*",
        *(
            F.col("severity")[category].alias(name)
            for category, name in _SEVERITY_COLUMNS.items()
        ),
    )


def score_and_monitor_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score and log pending requests, comparing the summary, drift and alerts before and after.

    Writes the updated log and its three reports to ``output_dir``, and the pre-scoring reports to
    its ``before`` subdirectory. Returns one row per stage: BEFORE and AFTER.
    """
    outputs = Outputs(spark, output_dir)
    model = models.read_production_model(spark, data_dir)
    baseline = read_baseline(spark, data_dir, settings).computed()
    PredictionLog(outputs).start_from(data_dir)

    def run_monitoring(stage: str, reports: Outputs) -> DataFrame:
        monitor(read_prediction_log(spark, outputs.path), baseline, reports, settings)
        return _read_monitoring_state(stage, reports)

    before_df = run_monitoring("BEFORE", outputs.folder("before"))
    grade_and_log(spark, data_dir, model, outputs)
    return before_df.union(run_monitoring("AFTER", outputs))
