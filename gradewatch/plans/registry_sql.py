"""DuckDB reference queries for the experiment registry jobs."""

from gradewatch.plans.shared_sql import render_per_feature
from gradewatch.schema import CANDIDATE_METRICS

_METRIC_NAMES = [metric.name for metric in CANDIDATE_METRICS]

LATEST_EXPERIMENTS_CTE = """latest AS (
    FROM experiment_records QUALIFY row_number() OVER (
        PARTITION BY experiment_id ORDER BY registered_at DESC, registration_id DESC) = 1)"""

_RANKING_CTES = f"""
WITH {LATEST_EXPERIMENTS_CTE},
listed AS (
    SELECT experiment_id, CAST(generate_subscripts(candidates, 1) AS INTEGER) AS candidate_no,
           unnest(candidates, recursive := true)
    FROM latest WHERE status = 'COMPLETED'),
sound AS (
    SELECT *, f1_macro >= 0.80 AND poor_recall >= 0.85 AS passed FROM listed
    WHERE {render_per_feature("{name} >= 0 AND NOT isnan({name})", " AND ", _METRIC_NAMES)}
      AND greatest(accuracy, f1_macro, poor_recall) <= 1),
ranked AS (
    SELECT experiment_id, candidate_no,
           CAST(row_number() OVER (
               PARTITION BY experiment_id
               ORDER BY passed DESC, f1_macro DESC, poor_recall DESC, prediction_latency_seconds,
                        training_duration_seconds, candidate_no) AS INTEGER) AS candidate_rank,
           model_name, model_version, passed, {render_per_feature("{name}", names=_METRIC_NAMES)}
    FROM sound)"""

RANK_CANDIDATES = f"{_RANKING_CTES} FROM ranked"

SELECT_CHAMPIONS = f"""{_RANKING_CTES},
counts AS (
    SELECT experiment_id, count(passed) AS candidate_count,
           count(*) FILTER (passed) AS validated_count
    FROM latest LEFT JOIN ranked USING (experiment_id) WHERE status = 'COMPLETED' GROUP BY ALL)
SELECT counts.*, candidate_rank IS NOT NULL AS champion_selected,
       model_name, model_version, accuracy, f1_macro, poor_recall
FROM counts LEFT JOIN (FROM ranked WHERE passed AND candidate_rank = 1) USING (experiment_id)"""

MODEL_LEADERBOARD = f"""{_RANKING_CTES}
SELECT model_name, model_version, count(*) AS entry_count, count(*) FILTER (passed) AS passed_count,
       count(*) FILTER (passed AND candidate_rank = 1) AS champion_count,
       champion_count / entry_count AS win_rate,
       avg(f1_macro) AS average_f1_macro, max(f1_macro) AS best_f1_macro
FROM ranked GROUP BY model_name, model_version"""

REGISTER_EXPERIMENTS = f"""
WITH {LATEST_EXPERIMENTS_CTE}
SELECT experiment_id,
       row_number() OVER (ORDER BY registered_at DESC, registration_id DESC) AS list_position,
       registration_id, status, created_at, completed_at, len(candidates) AS candidate_count,
       len(artifacts) AS artifact_count, error_message, count(*) OVER () AS experiment_count
FROM latest"""

EXPERIMENT_ARTIFACTS = f"""
WITH {LATEST_EXPERIMENTS_CTE}
SELECT *, count(artifact_path) OVER (PARTITION BY artifact_path) AS path_use_count
FROM (SELECT experiment_id, CAST(generate_subscripts(artifacts, 1) AS INTEGER) AS artifact_no,
             unnest(artifacts, recursive := true)
      FROM latest)"""

EXPERIMENT_LIFECYCLE_AUDIT = """
WITH histories AS (
    SELECT experiment_id, list(status ORDER BY registered_at, registration_id) AS history,
           count(DISTINCT created_at) > 1 AS created_at_changed,
           last((epoch_us(completed_at) - epoch_us(created_at)) / 1e6
                ORDER BY registered_at, registration_id) AS duration_seconds
    FROM (SELECT DISTINCT ON (registration_id) * FROM experiment_records) GROUP BY experiment_id)
SELECT *, CASE WHEN history[-1] = 'RUNNING' THEN 'UNFINISHED'
               WHEN len(history) = 2 AND history[1] = 'RUNNING'
                   AND history[2] IN ('COMPLETED', 'FAILED')
                    AND NOT created_at_changed AND duration_seconds >= 0 THEN 'REGULAR'
               ELSE 'IRREGULAR' END AS verdict
FROM histories"""

LOOKUP_EXPERIMENTS = rf"""
WITH {LATEST_EXPERIMENTS_CTE},
wanted AS (
    SELECT experiment_id, count(*) AS run_count, regexp_full_match(experiment_id, '[ \t]*') AS blank
    FROM candidate_runs GROUP BY experiment_id)
SELECT wanted.experiment_id, run_count,
       CASE WHEN blank THEN 'BLANK_ID' WHEN status IS NULL THEN 'NOT_FOUND'
           ELSE 'FOUND' END AS outcome,
       status, created_at, completed_at, random_state, dataset_path, error_message
FROM wanted LEFT JOIN latest ON latest.experiment_id = wanted.experiment_id AND NOT blank"""

CHECK_EXPERIMENT_METRICS = f"""
WITH listed AS (
    SELECT registration_id, experiment_id, unnest(candidates, recursive := true),
           CAST(generate_subscripts(candidates, 1) AS INTEGER) AS candidate_no
    FROM (SELECT DISTINCT ON (registration_id) * FROM experiment_records))
SELECT registration_id, candidate_no, metric_name, experiment_id, model_name,
       CASE WHEN x IS NULL OR isnan(x) THEN 'MISSING' WHEN x < 0 THEN 'BELOW_MINIMUM'
            WHEN x > 1 AND metric_name NOT LIKE '%seconds' THEN 'ABOVE_MAXIMUM' END AS rule,
       if(isnan(x), NULL, x) AS observed_value
FROM listed UNPIVOT INCLUDE NULLS (x FOR metric_name IN ({render_per_feature("{name}", names=_METRIC_NAMES)}))
WHERE rule IS NOT NULL"""
