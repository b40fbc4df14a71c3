"""DuckDB queries that define the expected results of the alert jobs."""

from gradewatch.plans.drift_sql import build_drift_ctes
from gradewatch.plans.shared_sql import LOG_DATE, LOG_HOUR


def build_check_ctes(segment: str, log_table: str = "prediction_log") -> str:
    """Build CTEs ending in ``checks``, which evaluates the three traffic rules per ``segment``."""
    return f"""
rules(rule_no, category, direction, warning, critical) AS (VALUES
    (1, 'PREDICTION_FAILURE_RATE', 1, 0.05, 0.15),
    (2, 'LOW_CONFIDENCE', -1, 0.70, 0.50),
    (3, 'HIGH_LATENCY', 1, 0.20, 1.00)),
traffic AS (
    SELECT {segment} AS segment, count(*) AS total_count,
           [avg(CAST(NOT success AS INTEGER)), avg(confidence) FILTER (success),
            avg(latency_seconds)]
               AS observations
    FROM {log_table} GROUP BY segment),
checks AS (
    SELECT segment, rule_no, category, total_count, observations[rule_no] AS observed_value,
           CASE WHEN direction * round(observed_value, 9) >= direction * critical THEN 'CRITICAL'
                WHEN direction * round(observed_value, 9) >= direction * warning THEN 'WARNING'
           END AS severity,
           CAST(if(severity = 'CRITICAL', critical, warning) AS DOUBLE) AS threshold_value
    FROM traffic, rules)"""


_FIRED_ALERTS_CTE = """fired AS (
    FROM checks WHERE severity IS NOT NULL
    UNION ALL BY NAME
    SELECT segment, 4 AS rule_no, 'DATA_DRIFT' AS category, arg_max(status, psi) AS observed_text,
           if(max(psi) >= 0.25, 'CRITICAL', 'WARNING') AS severity
    FROM drift GROUP BY segment HAVING max(psi) >= 0.10)"""

EVALUATE_ALERTS = f"""{build_drift_ctes()}, {build_check_ctes("0")}, {_FIRED_ALERTS_CTE}
SELECT category, severity, 'OPEN' AS status, observed_value, threshold_value, observed_text,
       if(bool_or(severity = 'CRITICAL') OVER (), 'CRITICAL', 'WARNING') AS overall_severity
FROM fired"""

DAILY_ALERT_REPORT = f"""{build_drift_ctes(segment="log_date")}, {build_check_ctes(LOG_DATE)}, {_FIRED_ALERTS_CTE}
SELECT segment AS log_date,
       coalesce(list(category ORDER BY rule_no) FILTER (severity = 'CRITICAL'), [])
           AS critical_categories,
       coalesce(list(category ORDER BY rule_no) FILTER (severity = 'WARNING'), [])
           AS warning_categories,
       CAST(count(category) AS INTEGER) AS alert_count,
       CASE WHEN critical_categories != [] THEN 'CRITICAL' WHEN alert_count > 0 THEN 'WARNING'
            ELSE 'INFO' END AS overall_severity
FROM traffic LEFT JOIN fired USING (segment) GROUP BY segment"""

ALERTS_BY_DATASET = f"""
WITH {build_check_ctes("dataset_id")}
SELECT segment AS dataset_id, category, severity, observed_value, threshold_value, total_count
FROM checks WHERE severity IS NOT NULL"""

ALERT_EPISODES = f"""
WITH {build_check_ctes(LOG_HOUR)},
firing AS (
    SELECT *, min(segment) FILTER (severity IS NULL) OVER (
        PARTITION BY category ORDER BY segment ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS resolved_at
    FROM checks QUALIFY severity IS NOT NULL)
SELECT category, min(segment) AS opened_at, resolved_at,
       if(resolved_at IS NULL, 'OPEN', 'RESOLVED') AS status,
       if(bool_or(severity = 'CRITICAL'), 'CRITICAL', 'WARNING') AS severity,
       count(*) AS hour_count, CAST(sum(total_count) AS BIGINT) AS total_count
FROM firing GROUP BY category, resolved_at"""
