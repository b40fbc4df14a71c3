"""DuckDB reference queries for the preprocessing jobs."""

from gradewatch.plans.shared_sql import (
    SPLIT_ASSIGNMENT_CTE,
    CLASSES_CTE,
    build_unpivot_query,
    render_per_feature,
)

_PREPROCESSOR_CTES = f"""
WITH {SPLIT_ASSIGNMENT_CTE},
observed AS (SELECT *, if(isfinite(x), x, NULL) AS value FROM ({build_unpivot_query("assigned")})),
train AS (SELECT feature_name, value FROM observed WHERE split_name = 'train'),
fills(feature_name, strategy, fill_value) AS (
    SELECT feature_name, 'mean', if(min(value) = max(value), min(value), avg(value)) FROM train
    GROUP BY 1
    UNION ALL SELECT feature_name, 'median', median(value) FROM train GROUP BY 1
    UNION ALL SELECT feature_name, 'most_frequent', first(value ORDER BY uses DESC, value)
              FROM (SELECT *, count(value) AS uses FROM train GROUP BY ALL) GROUP BY 1),
fitted AS (
    SELECT feature_name, strategy, count(*) - count(value) AS missing_count, fill_value,
           avg(filled) AS scaler_mean,
           if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scaler_scale
    FROM (SELECT *, coalesce(value, fill_value) AS filled
          FROM train JOIN fills USING (feature_name))
    GROUP BY feature_name, strategy, fill_value)"""

FIT_PREPROCESSOR = f"{_PREPROCESSOR_CTES} FROM fitted"

TRANSFORM_FEATURES = f"""{_PREPROCESSOR_CTES},
scaled AS (
    SELECT record_id, split_name, quality_label, feature_name,
           (coalesce(value, fill_value) - scaler_mean) / scaler_scale AS z
    FROM observed JOIN fitted USING (feature_name) WHERE strategy = 'median')
SELECT record_id, split_name, {render_per_feature("max(z) FILTER (feature_name = '{name}') AS {name}")},
       quality_label
FROM scaled GROUP BY record_id, split_name, quality_label"""

SUMMARIZE_SPLITS = f"""
WITH {SPLIT_ASSIGNMENT_CTE}, {CLASSES_CTE},
sizes AS (
    SELECT quality_label, label_no, count(*) AS m, sum(count(*)) OVER () AS n,
           CAST(round_even(n * 15 / 100, 0) AS BIGINT) AS seats
    FROM assigned JOIN classes ON label = quality_label WHERE trainable GROUP BY 1, 2),
first_draw AS (
    SELECT *, seats * m // n + if(row_number() OVER (ORDER BY seats * m % n DESC, label_no)
                                  <= seats - sum(seats * m // n) OVER (), 1, 0) AS test
    FROM sizes),
second_draw AS (
    SELECT *, claim // rest + if(row_number() OVER (ORDER BY claim % rest DESC, label_no)
                                 <= seats - sum(claim // rest) OVER (), 1, 0) AS validation
    FROM (SELECT *, seats * (m - test) AS claim, n - seats AS rest FROM first_draw))
SELECT split_name, quality_label, CAST(drawn AS BIGINT) AS record_count,
       CAST(sum(drawn) OVER (PARTITION BY split_name) AS BIGINT) AS split_count,
       record_count / split_count AS share
FROM (SELECT quality_label, test, validation, m - test - validation AS train FROM second_draw)
UNPIVOT (drawn FOR split_name IN (train, validation, test))
WHERE drawn > 0"""

BALANCED_CLASS_WEIGHTS = f"""
WITH {SPLIT_ASSIGNMENT_CTE}
SELECT record_id, quality_label, count(*) OVER (PARTITION BY quality_label) AS class_count,
       count(*) OVER () / (count(DISTINCT quality_label) OVER () * class_count) AS weight
FROM assigned WHERE trainable AND split_name = 'train'"""
