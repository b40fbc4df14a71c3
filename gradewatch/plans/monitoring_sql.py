"""DuckDB reference queries for the prediction log summaries."""

from gradewatch.plans.shared_sql import (
    PREDICTED_CLASS_COUNTS,
    LOG_DATE,
    LOG_HOUR,
    MEAN_METRICS,
    OUTCOME_COUNTS,
)

_SERVED_CONDITION = "success AND model_name IS NOT NULL AND model_version IS NOT NULL"

MONITORING_SUMMARY = f"""
WITH versions AS (
    SELECT model_name || ':' || model_version AS model, count(*) AS n
    FROM prediction_log WHERE {_SERVED_CONDITION} GROUP BY model)
SELECT {OUTCOME_COUNTS}, {MEAN_METRICS}, {PREDICTED_CLASS_COUNTS},
       (SELECT coalesce(list(versions ORDER BY model), []) FROM versions) AS model_versions
FROM prediction_log"""

LATEST_PREDICTIONS = """
SELECT CAST(row_number() OVER (ORDER BY logged_at, prediction_id) AS INTEGER) AS list_position,
       prediction_id, logged_at, prediction, confidence, model_name, model_version,
       latency_seconds, success, error_message
FROM (FROM prediction_log ORDER BY logged_at DESC, prediction_id DESC LIMIT 100)"""

SUMMARY_BY_HOUR = f"""
SELECT *, coalesce(date_sub('hour', lag(window_start) OVER (ORDER BY window_start), window_start)
                   - 1, 0) AS silent_hours_before
FROM (SELECT {LOG_HOUR} AS window_start, {OUTCOME_COUNTS}, {MEAN_METRICS}, {PREDICTED_CLASS_COUNTS}
      FROM prediction_log GROUP BY window_start)"""

SUMMARY_BY_MODEL_VERSION = f"""
SELECT {LOG_DATE} AS log_date, model_name, model_version, count(*) AS prediction_count,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS traffic_share,
       count(DISTINCT dataset_id) AS dataset_count, {MEAN_METRICS}, {PREDICTED_CLASS_COUNTS}
FROM prediction_log WHERE {_SERVED_CONDITION} GROUP BY log_date, model_name, model_version"""

RUNNING_SUMMARY = f"""
WITH dated AS (SELECT *, {LOG_DATE} AS own_date FROM prediction_log)
SELECT * EXCLUDE (successful_count)
FROM (SELECT log_date, count(*) FILTER (own_date = log_date) AS day_count,
             {OUTCOME_COUNTS}, {MEAN_METRICS}, {PREDICTED_CLASS_COUNTS}
      FROM (SELECT DISTINCT own_date AS log_date FROM dated) JOIN dated ON own_date <= log_date
      GROUP BY log_date)"""

FAILURE_REASONS = """
SELECT string_split(error_message, chr(10))[1] AS reason, count(*) AS failure_count,
       count(*) / sum(count(*)) OVER () AS share, count(DISTINCT dataset_id) AS dataset_count,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen,
       avg(latency_seconds) AS average_latency_seconds
FROM prediction_log WHERE NOT success GROUP BY reason"""

LATEST_PREDICTION_PER_DATASET = """
SELECT dataset_id, count(*) OVER (PARTITION BY dataset_id) AS prediction_count,
       prediction_id, logged_at, prediction, confidence,
       lag(prediction) OVER in_time AS previous_prediction,
       coalesce(previous_prediction = 'GOOD' AND prediction != 'GOOD'
                OR previous_prediction = 'ACCEPTABLE' AND prediction = 'POOR', false) AS worsened
FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
WHERE success AND dataset_id IS NOT NULL AND prediction IS NOT NULL
WINDOW in_time AS (PARTITION BY dataset_id ORDER BY logged_at, prediction_id)
QUALIFY row_number() OVER in_time = prediction_count"""

_PROMOTION_PERIODS_CTE = """periods AS (
    SELECT *, promoted_at AS valid_from,
           lead(promoted_at) OVER (ORDER BY promoted_at, promotion_id) AS valid_to
    FROM model_promotions)"""
_IN_PERIOD_CONDITION = (
    "logged_at >= valid_from AND logged_at < coalesce(valid_to, 'infinity')"
)

PRODUCTION_MODEL_HISTORY = f"""
WITH {_PROMOTION_PERIODS_CTE}
SELECT promotion_id, periods.model_name, periods.model_version,
       if(valid_to IS NULL, status, 'ARCHIVED') AS current_status, valid_from, valid_to,
       count(logged_at) AS request_count, count(*) FILTER (NOT success) AS failed_count,
       avg(latency_seconds) AS average_latency_seconds
FROM periods LEFT JOIN prediction_log ON {_IN_PERIOD_CONDITION} GROUP BY ALL"""

STALE_MODEL_PREDICTIONS = f"""
WITH {_PROMOTION_PERIODS_CTE}
SELECT DISTINCT prediction_id, logged_at, served.model_name, served.model_version, promotion_id,
       periods.model_name AS expected_name, periods.model_version AS expected_version,
       CASE WHEN status IS DISTINCT FROM 'ACTIVE' THEN 'NO_ACTIVE_MODEL'
            WHEN (served.model_name, served.model_version) != (expected_name, expected_version)
            THEN 'WRONG_MODEL' END AS reason
FROM (FROM prediction_log WHERE {_SERVED_CONDITION}) AS served LEFT JOIN periods ON {_IN_PERIOD_CONDITION}
WHERE reason IS NOT NULL"""
