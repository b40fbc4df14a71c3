"""DuckDB reference queries for the holdout evaluation jobs."""

from gradewatch.plans.shared_sql import (
    CLASSES_CTE,
    LABELS,
    render_per_feature,
    build_metrics_query,
)

_EVALUATION_CTES = f"""
WITH {CLASSES_CTE},
predictions AS (SELECT DISTINCT * FROM holdout_predictions),
known AS (
    SELECT * FROM predictions JOIN candidate_runs USING (run_id)
    WHERE actual_label IN {LABELS} AND prediction IN {LABELS}),
evaluations AS ({build_metrics_query("predictions", "run_id, split_name", "actual_label")}),
usable_rows AS (
    FROM predictions SEMI JOIN (FROM evaluations WHERE usable) USING (run_id, split_name)),
ranking AS (
    SELECT run_id, experiment_id,
           CAST(row_number() OVER (
               PARTITION BY experiment_id
               ORDER BY passed DESC, round(f1_macro, 9) DESC, round(poor_recall, 9) DESC,
                        prediction_latency_seconds, training_duration_seconds, run_id
           ) AS INTEGER) AS candidate_rank,
           model_name, model_version, passed, accuracy, f1_macro, poor_recall
    FROM candidate_runs JOIN evaluations USING (run_id)
    WHERE usable AND split_name = 'validation')"""

CONFUSION_MATRIX = f"""{_EVALUATION_CTES}
SELECT run_id, split_name, label AS actual_label, label_no,
       count(*) FILTER (r.actual_label = label AND prediction = 'GOOD') AS predicted_good,
       count(*) FILTER (r.actual_label = label AND prediction = 'ACCEPTABLE')
           AS predicted_acceptable,
       count(*) FILTER (r.actual_label = label AND prediction = 'POOR') AS predicted_poor
FROM usable_rows AS r, classes GROUP BY run_id, split_name, label, label_no"""

METRICS_BY_CLASS = f"""{_EVALUATION_CTES}
SELECT run_id, split_name, label AS quality_label,
       coalesce(avg(CAST(actual_label = label AS INTEGER)) FILTER (prediction = label), 0)
           AS precision_score,
       coalesce(avg(CAST(prediction = label AS INTEGER)) FILTER (actual_label = label), 0)
           AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
           AS f1_score,
       count(*) FILTER (actual_label = label) AS support
FROM usable_rows, classes GROUP BY run_id, split_name, label"""

_METRIC_NAMES = (
    "accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "poor_recall",
)

EVALUATE_CLASSIFIERS = f"""{_EVALUATION_CTES}
SELECT run_id, split_name, prediction_count,
       {render_per_feature("if(usable, {name}, NULL) AS {name}", names=_METRIC_NAMES)},
       CASE WHEN usable THEN if(round(f1_macro, 9) < 0.80, ['f1_macro'], [])
                             || if(round(poor_recall, 9) < 0.85, ['poor_recall'], []) END
                                 AS rejection_reasons,
       CASE WHEN passed THEN 'VALIDATED' WHEN usable THEN 'REJECTED'
           ELSE 'INVALID_INPUT' END AS status
FROM evaluations"""

COMPARE_CANDIDATE_RUNS = f"{_EVALUATION_CTES} FROM ranking"

PROMOTE_CHAMPION = f"""{_EVALUATION_CTES}
SELECT experiment_id,
       CASE WHEN run_id IS NULL THEN 'NO_CHAMPION' WHEN test.passed THEN 'PROMOTED'
            ELSE 'REFUSED' END AS outcome,
       run_id, model_name, model_version, test.accuracy, test.f1_macro, test.poor_recall
FROM (SELECT DISTINCT experiment_id FROM candidate_runs)
LEFT JOIN (FROM ranking WHERE passed AND candidate_rank = 1) USING (experiment_id)
LEFT JOIN (FROM evaluations WHERE usable AND split_name = 'test') AS test USING (run_id)"""

COMPARE_RUN_PAIRS = f"""{_EVALUATION_CTES},
verdicts AS (SELECT *, prediction = actual_label AS hit FROM known WHERE split_name = 'validation')
SELECT a.run_id AS run_a, b.run_id AS run_b, experiment_id, count(*) AS shared_count,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
       count(*) FILTER (NOT (a.hit OR b.hit)) AS neither_right,
       avg(CAST(a.prediction = b.prediction AS INTEGER)) AS agreement
FROM verdicts AS a JOIN verdicts AS b USING (experiment_id, record_id)
WHERE a.run_id < b.run_id GROUP BY ALL"""

EVALUATION_BY_DATASET = f"""{_EVALUATION_CTES},
located AS (FROM known LEFT JOIN quality_records USING (record_id))
SELECT model_name, dataset_id, prediction_count, record_count, accuracy, f1_macro, poor_recall
FROM ({build_metrics_query("located", "model_name, dataset_id", "actual_label")})"""

ACCURACY_BY_CONFIDENCE = f"""{_EVALUATION_CTES}
SELECT model_name,
       CASE WHEN confidence <= 0.50 THEN 'CRITICAL' WHEN confidence <= 0.70 THEN 'WARNING'
            WHEN confidence > 0.70 THEN 'NORMAL' ELSE 'UNKNOWN' END AS band,
       count(*) AS prediction_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share,
       avg(confidence) AS average_confidence,
       avg(CAST(prediction = actual_label AS INTEGER)) AS accuracy
FROM known GROUP BY model_name, band"""

CHECK_EVALUATION_INPUT = f"""{_EVALUATION_CTES},
expected AS (
    SELECT experiment_id, split_name, count(DISTINCT record_id) AS records
    FROM predictions JOIN candidate_runs USING (run_id) GROUP BY ALL),
checks AS (
    SELECT run_id, split_name, count(record_id) AS prediction_count,
           coalesce(max(records), 0) AS expected_count,
           count(record_id) FILTER (actual_label IS NULL OR prediction IS NULL) AS null_count,
           coalesce(list_sort(list(DISTINCT actual_label) FILTER (actual_label NOT IN {LABELS})),
            [])
               AS unknown_actuals,
           coalesce(list_sort(list(DISTINCT prediction) FILTER (prediction NOT IN {LABELS})), [])
               AS unknown_predictions
    FROM (SELECT *, unnest(['validation', 'test']) AS split_name FROM candidate_runs)
    LEFT JOIN predictions USING (run_id, split_name)
    LEFT JOIN expected USING (experiment_id, split_name)
    GROUP BY run_id, split_name)
SELECT *, prediction_count > 0 AND prediction_count = expected_count AND null_count = 0
          AND unknown_actuals = [] AND unknown_predictions = [] AS usable
FROM checks"""
