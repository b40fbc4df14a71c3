"""DuckDB reference queries for the scoring jobs."""

from gradewatch.plans.shared_sql import (
    SPLIT_ASSIGNMENT_CTE,
    ALL_FEATURES_FINITE,
    FEATURE_RANGES_CTE,
    render_per_feature,
    is_json_object,
    build_json_members_query,
    build_metrics_query,
)

SERVING_MODEL_CTE = """serving AS (
    SELECT linear_models.*, model_name AS serving_name, model_version AS serving_version
    FROM (FROM model_promotions ORDER BY promoted_at DESC, promotion_id DESC LIMIT 1)
    JOIN linear_models USING (promotion_id))"""


def build_scoring_query(table: str, models_table: str = "serving") -> str:
    """Build a query that scores each row of ``table`` with each linear model in ``models_table``."""

    def build_logit_expr(label: str, label_index: int) -> str:
        imputed_value = (
            "if(isfinite(CAST({name} AS DOUBLE)), {name}, fill_values[{number}])"
        )
        term = f"weights_{label}[{{number}}] * ({imputed_value} - means[{{number}}]) / scales[{{number}}]"
        return (
            f"intercepts[{label_index}] + {render_per_feature(term, ' + ')} AS {label}"
        )

    return f"""
    SELECT *, 1 / (1 + exp(acceptable - good) + exp(poor - good)) AS p_good,
           1 / (1 + exp(good - acceptable) + exp(poor - acceptable)) AS p_acceptable,
           1 / (1 + exp(good - poor) + exp(acceptable - poor)) AS p_poor,
           CASE greatest(good, acceptable, poor)
               WHEN acceptable THEN 'ACCEPTABLE' WHEN good THEN 'GOOD'
                   ELSE 'POOR' END AS prediction,
           greatest(p_good, p_acceptable, p_poor) AS confidence
    FROM (SELECT *, {build_logit_expr("good", 1)}, {build_logit_expr("acceptable", 2)}, {build_logit_expr("poor", 3)}
          FROM {table}, {models_table})"""


REQUEST_VALIDATION_CTES = f"""
WITH {FEATURE_RANGES_CTE}, {SERVING_MODEL_CTE},
requests AS (SELECT DISTINCT *, {is_json_object("body")} AS well_formed FROM scoring_requests),
objects AS MATERIALIZED (FROM requests WHERE well_formed),
members AS ({build_json_members_query("objects", "request_id", "body")}),
checks(request_id, field_name, rule) AS (
    SELECT request_id, '', 'MALFORMED' FROM requests WHERE NOT well_formed
    UNION ALL
    SELECT request_id, key, 'UNKNOWN_FIELD' FROM members ANTI JOIN ranges ON key = feature_name
    UNION ALL
    SELECT request_id, key,
           CASE WHEN coalesce(type, 'NULL') = 'NULL' THEN 'MISSING'
                WHEN number IS NULL OR isinf(number) THEN 'NOT_A_NUMBER'
                WHEN whole AND number != floor(number) THEN 'NOT_WHOLE'
                WHEN number NOT BETWEEN low AND high THEN 'OUT_OF_RANGE' END
    FROM (SELECT request_id, feature_name AS key, low, high, whole FROM objects, ranges)
    LEFT JOIN members USING (request_id, key)),
violations AS (FROM checks WHERE rule IS NOT NULL),
inputs AS (
    SELECT request_id, {render_per_feature("max(number) FILTER (key = '{name}') AS {name}")}
    FROM members ANTI JOIN violations USING (request_id) GROUP BY request_id),
outcomes AS (
    SELECT *, prediction IS NOT NULL AS success
    FROM requests LEFT JOIN ({build_scoring_query("inputs")}) USING (request_id))"""

CHECK_SCORING_REQUESTS = f"{REQUEST_VALIDATION_CTES} FROM violations"

SCORE_AND_LOG_REQUESTS = f"""{REQUEST_VALIDATION_CTES},
messages AS (
    SELECT request_id, 'Invalid request: ' || string_agg(
        concat_ws(' ', rule, nullif(field_name, '')), ', ' ORDER BY field_name) AS error_message
    FROM violations GROUP BY request_id)
SELECT request_id, success, prediction, confidence, p_good, p_acceptable, p_poor,
       serving_name AS model_name, serving_version AS model_version, error_message
FROM outcomes LEFT JOIN messages USING (request_id)"""

SCORE_QUALITY_RECORDS = f"""
WITH {SERVING_MODEL_CTE}
SELECT record_id, {render_per_feature("if(isfinite(CAST({name} AS DOUBLE)), 0, 1)", " + ")} AS imputed_count,
       prediction, confidence, p_good, p_acceptable, p_poor,
       serving_name AS model_name, serving_version AS model_version
FROM ({build_scoring_query("quality_records")})"""

REPLAY_LOG_WITH_CURRENT_MODEL = f"""
WITH {SERVING_MODEL_CTE},
logged AS (
    SELECT DISTINCT prediction_id, model_name, model_version, prediction AS logged_prediction,
           confidence AS old_confidence, input_features.*
    FROM prediction_log WHERE success AND prediction IS NOT NULL),
inputs AS (FROM logged WHERE {ALL_FEATURES_FINITE})
SELECT model_name, model_version, logged_prediction, prediction AS new_prediction,
       count(*) AS prediction_count, avg(old_confidence) AS logged_confidence,
       avg(confidence) AS new_confidence
FROM ({build_scoring_query("inputs")}) GROUP BY ALL"""

BACKTEST_STORED_MODELS = f"""
WITH {SPLIT_ASSIGNMENT_CTE},
weekly AS (
    SELECT *, CAST(date_trunc('week', make_timestamp(epoch_us(measured_at))) AS DATE) AS week_start
    FROM assigned WHERE trainable),
grades AS ({build_scoring_query("weekly", "linear_models")})
SELECT promotion_id, week_start, record_count, accuracy, f1_macro, poor_recall, passed
FROM ({build_metrics_query("grades", "promotion_id, week_start", "quality_label")})"""

SCORE_WITH_STORED_FOREST = f"""
WITH RECURSIVE forest AS (
    SELECT *, feature_name IS NULL OR threshold + left_no + right_no IS NULL AS is_leaf
    FROM forest_nodes WHERE promotion_id = (SELECT max(promotion_id) FROM forest_nodes)),
walks AS (
    SELECT record_id, tree_no, node_no FROM quality_records, forest WHERE node_no = 0 AND {ALL_FEATURES_FINITE}
    UNION ALL
    SELECT record_id, tree_no,
           if(CASE feature_name {render_per_feature("WHEN '{name}' THEN {name}", " ")} END <= threshold,
              left_no, right_no)
    FROM walks JOIN forest USING (tree_no, node_no) JOIN quality_records USING (record_id)
    WHERE NOT is_leaf),
shares AS (
    SELECT record_id, avg(p_good) AS p_good, avg(p_acceptable) AS p_acceptable,
           avg(p_poor) AS p_poor
    FROM walks JOIN forest USING (tree_no, node_no) WHERE is_leaf GROUP BY record_id)
SELECT record_id,
       CASE round(greatest(p_good, p_acceptable, p_poor), 9)
           WHEN round(p_acceptable, 9) THEN 'ACCEPTABLE' WHEN round(p_good, 9) THEN 'GOOD'
           ELSE 'POOR' END AS prediction,
       greatest(p_good, p_acceptable, p_poor) AS confidence, p_good, p_acceptable, p_poor
FROM shares"""
