"""DuckDB reference queries for the jobs that process raw log lines."""

from gradewatch.plans.shared_sql import (
    LABELS,
    MEAN_METRICS,
    OUTCOME_COUNTS,
    is_json_object,
    build_json_members_query,
)

LOG_PARSING_CTES = rf"""
WITH filled AS (
    SELECT *, {is_json_object("line_text")} AS well_formed
    FROM log_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')),
objects AS MATERIALIZED (FROM filled WHERE well_formed),
members AS ({build_json_members_query("objects", "file_id, line_no", "line_text")}),
feature_objects AS MATERIALIZED (
    SELECT file_id, line_no, value AS content FROM members
    WHERE key = 'input_features' AND type = 'OBJECT'),
feature_lists AS (
    SELECT file_id, line_no, count(key) = count(number) AS all_numbers,
           coalesce(list({{'name': key, 'value': number}} ORDER BY key) FILTER (key IS NOT NULL),
            [])
               AS features
    FROM feature_objects
    LEFT JOIN ({build_json_members_query("feature_objects", "file_id, line_no", "content")})
        USING (file_id, line_no)
    GROUP BY file_id, line_no),
checked AS (
    SELECT *,
           CASE WHEN lower(text) IN ('true', 't', 'yes', 'y', 'on', '1') OR type = 'DOUBLE'
               AND number = 1
                THEN true
                WHEN lower(text) IN ('false', 'f', 'no', 'n', 'off', '0') OR type = 'DOUBLE'
                    AND number = 0
                THEN false END AS truth,
           CASE WHEN key IN ('prediction_id', 'timestamp') THEN type = 'VARCHAR' AND text != ''
                WHEN key = 'latency_seconds' THEN number >= 0
                WHEN key = 'success' THEN truth IS NOT NULL
                WHEN key = 'prediction' THEN type = 'NULL' OR text IN {LABELS}
                WHEN key = 'confidence' THEN type = 'NULL' OR number BETWEEN 0 AND 1
                WHEN key = 'input_features' THEN type = 'NULL' OR all_numbers
                WHEN key IN ('model_name', 'model_version', 'error_message')
                THEN type IN ('NULL', 'VARCHAR') END AS sound
    FROM (SELECT file_id, line_no,
                 unnest(['prediction_id', 'timestamp', 'latency_seconds', 'success']) AS key
                 FROM objects)
    FULL JOIN members USING (file_id, line_no, key)
    LEFT JOIN feature_lists USING (file_id, line_no)),
violations AS (
    SELECT file_id, line_no, 'SCHEMA' AS reason, list(key ORDER BY key) AS bad_keys
    FROM checked WHERE sound IS NOT TRUE GROUP BY ALL
    UNION ALL SELECT file_id, line_no, 'MALFORMED', [] FROM filled WHERE NOT well_formed),
records AS (
    SELECT file_id, line_no, max(text) FILTER (key = 'prediction_id') AS prediction_id,
           TRY_CAST(max(text) FILTER (key = 'timestamp' AND regexp_full_match(text,
               '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)'
           )) AS TIMESTAMPTZ) AS logged_at,
           max(text) FILTER (key = 'prediction') AS prediction,
           max(number) FILTER (key = 'confidence') AS confidence,
           max(text) FILTER (key = 'model_name') AS model_name,
           max(text) FILTER (key = 'model_version') AS model_version,
           any_value(features) AS features,
           max(number) FILTER (key = 'latency_seconds') AS latency_seconds,
           max(truth) FILTER (key = 'success') AS success,
           max(text) FILTER (key = 'error_message') AS error_message
    FROM checked ANTI JOIN violations USING (file_id, line_no) GROUP BY file_id, line_no)"""

LOAD_PREDICTION_LOG = f"{LOG_PARSING_CTES} FROM records"

LOG_LINE_VIOLATIONS = f"{LOG_PARSING_CTES} FROM violations"

SUMMARIZE_LOG_FILES = f"""{LOG_PARSING_CTES}
SELECT file_id, min(line_no) AS first_bad_line FROM violations GROUP BY file_id
UNION ALL BY NAME
SELECT file_id, {OUTCOME_COUNTS}, {MEAN_METRICS}
FROM (SELECT file_id FROM log_lines EXCEPT SELECT file_id FROM violations)
LEFT JOIN records USING (file_id) GROUP BY file_id"""

MERGE_LOG_LINES = f"""{LOG_PARSING_CTES},
offered AS (
    SELECT *, count(*) OVER (PARTITION BY prediction_id) AS line_count
    FROM records WHERE logged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY file_id, line_no) = 1)
SELECT DISTINCT prediction_id, 'EXISTING' AS origin, coalesce(line_count, 0) AS line_count,
       logged_at, dataset_id, prediction, confidence, latency_seconds, success
FROM prediction_log LEFT JOIN (SELECT prediction_id, line_count FROM offered) USING (prediction_id)
UNION ALL
SELECT prediction_id, 'INSERTED', line_count, logged_at, NULL, prediction, confidence,
       latency_seconds, success
FROM offered ANTI JOIN prediction_log USING (prediction_id)"""
