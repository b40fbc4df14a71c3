"""DuckDB SQL for the expected output of the ingestion streams once all input is processed."""

from gradewatch.plans.logs_sql import LOG_PARSING_CTES
from gradewatch.plans.registry_sql import LATEST_EXPERIMENTS_CTE
from gradewatch.plans.scoring_sql import REQUEST_VALIDATION_CTES
from gradewatch.plans.shared_sql import LOG_DATE

STREAM_LOG_VALIDATION = f"""{LOG_PARSING_CTES}
SELECT file_id, line_no, 'quarantine' AS sink, reason FROM violations
UNION ALL BY NAME
SELECT file_id, line_no, 'accepted' AS sink, prediction_id, logged_at, success, latency_seconds
FROM records"""

STREAM_SCORE_REQUESTS = f"""{REQUEST_VALIDATION_CTES}
SELECT request_id, dataset_id, received_at, success, prediction, confidence,
       serving_version AS model_version
FROM outcomes"""

STREAM_DEDUPLICATE_LOG = f"""
SELECT DISTINCT prediction_id, {LOG_DATE} AS log_date, logged_at, dataset_id, prediction,
       confidence, latency_seconds, success
FROM prediction_log"""

STREAM_EXPERIMENT_REGISTRY = f"""
WITH {LATEST_EXPERIMENTS_CTE}
SELECT experiment_id, registration_id, registered_at, status, completed_at,
       len(candidates) AS candidate_count, error_message
FROM latest"""
