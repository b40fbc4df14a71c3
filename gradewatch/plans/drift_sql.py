"""DuckDB queries that define the expected results of the drift jobs."""

from collections.abc import Sequence

from gradewatch.plans.shared_sql import (
    CLASSES_CTE,
    ALL_FEATURES_FINITE,
    LABELS,
    LOG_DATE,
    build_unpivot_query,
    render_per_feature,
)
from gradewatch.schema import QUALITY_SCHEMA

REFERENCE_FROM_CLAUSE = f"FROM quality_records WHERE {ALL_FEATURES_FINITE}"
PRODUCTION_FROM_CLAUSE = f"""
    FROM (SELECT *, input_features.*, {LOG_DATE} AS log_date FROM prediction_log WHERE success)
    WHERE {ALL_FEATURES_FINITE}"""


def status(psi_expr: str) -> str:
    """Build a ``CASE`` expression mapping a population stability index (PSI) to a drift status."""
    return f"""CASE WHEN {psi_expr} >= 0.25 THEN 'DRIFTED' WHEN {psi_expr} >= 0.10 THEN 'WARNING'
                    WHEN {psi_expr} < 0.10 THEN 'STABLE' ELSE 'INSUFFICIENT_DATA' END"""


def build_drift_ctes(
    segment: str = "0",
    scope: str = "0",
    reference: str = REFERENCE_FROM_CLAUSE,
    production: str = PRODUCTION_FROM_CLAUSE,
    features: Sequence[str] = QUALITY_SCHEMA.feature_names,
) -> str:
    """Build a ``WITH`` clause ending in ``drift``: one row per feature and production ``segment``.

    Production rows are compared with the reference rows of the same ``scope``.
    """
    return f"""
WITH reference AS (SELECT *, {scope} AS scope FROM ({reference})),
production AS (SELECT *, {scope} AS scope, {segment} AS segment FROM ({production})),
reference_values AS (SELECT scope, feature_name, x FROM ({build_unpivot_query("reference", features)})),
production_values AS (SELECT scope, segment, feature_name, x
 FROM ({build_unpivot_query("production", features)})),
ordered AS (
    SELECT scope, feature_name, list(x ORDER BY x) AS xs, count(*) AS reference_count,
           avg(x) AS reference_mean, if(min(x) = max(x), 0, stddev_pop(x)) AS reference_std
    FROM reference_values GROUP BY ALL),
cut AS (
    SELECT * EXCLUDE (xs), list_sort(list_distinct(list_filter(
        list_transform(
            list_transform(range(1, 10), lambda k: k * (reference_count - 1)),
            lambda tenths: xs[tenths // 10 + 1]
                + (xs[(tenths + 9) // 10 + 1] - xs[tenths // 10 + 1]) * (tenths % 10) / 10),
        lambda decile: decile > xs[1] AND decile < xs[-1]))) AS cuts
    FROM ordered),
edges AS (
    SELECT scope, feature_name, CAST(n AS INTEGER) AS bin_no,
           if(n > 1, cuts[n - 1], NULL) AS lower_edge,
           cuts[n] AS upper_edge, CAST(len(cuts) + 1 AS INTEGER) AS bin_count
    FROM (SELECT *, unnest(range(1, len(cuts) + 2)) AS n FROM cut)),
reference_bins AS (
    SELECT scope, feature_name, bin_no,
           count(*) FILTER ((x < lower_edge OR x >= upper_edge) IS NOT TRUE) AS reference_hits,
           greatest(reference_hits / count(*), 1e-6) AS r
    FROM reference_values JOIN edges USING (scope, feature_name)
    GROUP BY scope, feature_name, bin_no),
production_bins AS (
    SELECT scope, segment, feature_name, bin_no, count(*) AS production_count, avg(x) AS mean,
           count(*) FILTER ((x < lower_edge OR x >= upper_edge) IS NOT TRUE) AS production_hits,
           greatest(production_hits / count(*), 1e-6) AS p
    FROM production_values JOIN edges USING (scope, feature_name)
    GROUP BY scope, segment, feature_name, bin_no),
bins AS (FROM production_bins JOIN reference_bins USING (scope, feature_name, bin_no)),
drift AS (
    SELECT *, if(production_count >= 30, total, NULL) AS psi, {status("psi")} AS status,
           if(production_count >= 30,
              abs(production_mean - reference_mean) / if(reference_std = 0, 1, reference_std), NULL)
               AS normalized_mean_difference
    FROM (SELECT scope, segment, feature_name, production_count, any_value(mean) AS production_mean,
                 sum((p - r) * ln(p / r)) AS total
          FROM bins GROUP BY ALL)
    JOIN cut USING (scope, feature_name))"""


PRODUCTION_FEATURES = f"""
SELECT prediction_id, logged_at, {render_per_feature("CAST({name} AS DOUBLE) AS {name}")} {PRODUCTION_FROM_CLAUSE}"""

REFERENCE_BIN_EDGES = f"{build_drift_ctes()} SELECT * EXCLUDE (scope) FROM edges"

DRIFT_REPORT = f"""{build_drift_ctes()}
SELECT feature_name, reference_count, production_count, reference_mean, production_mean,
       reference_std, normalized_mean_difference, psi, status,
       {status("max(psi) OVER ()")} AS overall_status
FROM drift WHERE production_count >= 30
UNION ALL BY NAME
SELECT (SELECT count(*) FROM reference) AS reference_count, count(*) AS production_count,
       'INSUFFICIENT_DATA' AS overall_status
FROM production HAVING count(*) < 30"""

DRIFT_BIN_COUNTS = f"""{build_drift_ctes()}
SELECT feature_name, bin_no, reference_hits AS reference_count, production_hits AS production_count,
       r AS reference_share, p AS production_share, (p - r) * ln(p / r) AS psi_term
FROM bins"""

DRIFT_BY_MODEL_VERSION = f"""{build_drift_ctes(segment="[model_name, model_version]")}
SELECT segment[1] AS model_name, segment[2] AS model_version, feature_name, production_count,
       production_mean, normalized_mean_difference, psi, status
FROM drift"""

_TRAILING_WEEK_FROM_CLAUSE = f"""
    FROM ({PRODUCTION_FROM_CLAUSE}) JOIN (SELECT DISTINCT log_date AS last_date {PRODUCTION_FROM_CLAUSE})
    ON last_date - log_date BETWEEN 0 AND 6"""

DRIFT_TRAILING_WEEK = f"""{build_drift_ctes(segment="last_date", production=_TRAILING_WEEK_FROM_CLAUSE)}
SELECT segment AS log_date, feature_name, production_count, psi, status,
       lag(status) OVER (PARTITION BY feature_name ORDER BY segment) AS previous_status
FROM drift"""

DRIFT_BY_DATASET = f"""{build_drift_ctes(scope="dataset_id")},
sizes AS (
    SELECT scope, coalesce(earlier, 0) AS reference_count, coalesce(later, 0) AS production_count
    FROM (SELECT scope, count(*) AS earlier FROM reference GROUP BY scope)
    FULL JOIN (SELECT scope, count(*) AS later FROM production GROUP BY scope) USING (scope)
    WHERE scope IS NOT NULL)
SELECT scope AS dataset_id, reference_count, production_count,
       CAST(count(*) FILTER (status = 'DRIFTED') AS INTEGER) AS drifted_count,
       CAST(count(*) FILTER (status = 'WARNING') AS INTEGER) AS warning_count,
       CAST(count(*) FILTER (status = 'STABLE') AS INTEGER) AS stable_count,
       max(psi) AS max_psi, {status("max(psi)")} AS overall_status
FROM sizes LEFT JOIN (SELECT scope, psi, status FROM drift WHERE reference_count >= 30)
    USING (scope)
GROUP BY scope, reference_count, production_count"""

PREDICTED_CLASS_DRIFT = f"""
WITH {CLASSES_CTE},
reference AS (
    SELECT label, greatest(avg(CAST(quality_label = label AS INTEGER)), 1e-6) AS r
    FROM quality_records, classes WHERE quality_label IN {LABELS} GROUP BY label),
daily AS (
    SELECT {LOG_DATE} AS log_date, label, count(*) AS production_count,
           avg(CAST(prediction = label AS INTEGER)) AS share, greatest(share, 1e-6) AS p
    FROM prediction_log, classes WHERE success AND prediction IN {LABELS} GROUP BY log_date, label)
SELECT log_date, production_count, max(share) FILTER (label = 'GOOD') AS good_share,
       max(share) FILTER (label = 'ACCEPTABLE') AS acceptable_share,
       max(share) FILTER (label = 'POOR') AS poor_share,
       if(production_count >= 30, sum((p - r) * ln(p / r)), NULL) AS psi, {status("psi")} AS status
FROM daily JOIN reference USING (label) GROUP BY log_date, production_count"""

_LINEITEM_FEATURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
_SHIP_DATE_FILTER_PREFIX = f"FROM lineitem WHERE {render_per_feature('isfinite({name})', ' AND ', _LINEITEM_FEATURES)} AND l_shipdate"
_LINEITEM_DRIFT_CTES = build_drift_ctes(
    reference=f"{_SHIP_DATE_FILTER_PREFIX} < '1998-07-01'",
    production=f"{_SHIP_DATE_FILTER_PREFIX} >= '1998-07-01'",
    features=_LINEITEM_FEATURES,
)

TABLE_DRIFT = f"""{_LINEITEM_DRIFT_CTES}
SELECT feature_name, CAST(len(cuts) + 1 AS INTEGER) AS bin_count, reference_count, production_count,
       reference_mean, production_mean, normalized_mean_difference, psi, status
FROM drift WHERE production_count >= 30"""
