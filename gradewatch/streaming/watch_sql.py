"""DuckDB reference queries for the monitoring streams' output after all input is processed."""

from gradewatch.plans.alerts_sql import build_check_ctes
from gradewatch.plans.drift_sql import build_drift_ctes
from gradewatch.plans.monitoring_sql import RUNNING_SUMMARY
from gradewatch.plans.shared_sql import (
    PREDICTED_CLASS_COUNTS,
    LOG_HOUR,
    MEAN_METRICS,
    OUTCOME_COUNTS,
)

STREAM_RUNNING_SUMMARY = RUNNING_SUMMARY

STREAM_SUMMARY_BY_WINDOW = f"""
SELECT * EXCLUDE (successful_count)
FROM (SELECT {LOG_HOUR} AS window_start, model_name, model_version,
             {OUTCOME_COUNTS}, {MEAN_METRICS}, {PREDICTED_CLASS_COUNTS}
      FROM prediction_log GROUP BY window_start, model_name, model_version)"""

STREAM_ALERTS_BY_WINDOW = f"""
WITH {build_check_ctes(f"{LOG_HOUR} - to_hours(back)", "prediction_log, range(3) AS shifts(back)")}
SELECT segment AS window_start, category, severity, observed_value, threshold_value, total_count
FROM checks WHERE severity IS NOT NULL"""

STREAM_DRIFT = f"""{build_drift_ctes(segment="log_date")}
SELECT segment AS log_date, feature_name, production_count, production_mean, psi, status
FROM drift"""
