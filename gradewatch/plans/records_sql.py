"""DuckDB reference queries for the labelled record validation jobs."""

from gradewatch.plans.shared_sql import (
    SPLIT_ASSIGNMENT_CTE,
    CLASSES_CTE,
    FEATURES,
    ALL_FEATURES_IN_RANGE,
    LABELS,
    FEATURE_RANGES_CTE,
    build_unpivot_query,
    render_per_feature,
)

INVALID_QUALITY_RECORDS = f"""
WITH {FEATURE_RANGES_CTE},
checks AS (
    SELECT record_id, feature_name AS column_name,
           CASE WHEN x IS NULL OR isnan(x) THEN 'MISSING'
                WHEN x < low THEN 'BELOW_MINIMUM' WHEN x > high THEN 'ABOVE_MAXIMUM' END AS rule,
           if(isnan(x), NULL, x) AS observed_value, CAST(NULL AS VARCHAR) AS observed_text
    FROM ({build_unpivot_query("quality_records")}) JOIN ranges USING (feature_name)
    UNION ALL
    SELECT record_id, 'quality_label',
           CASE WHEN quality_label IS NULL THEN 'MISSING'
                WHEN quality_label NOT IN {LABELS} THEN 'UNKNOWN_LABEL' END, NULL, quality_label
    FROM quality_records)
SELECT *, CAST(count(*) OVER (PARTITION BY record_id) AS INTEGER) AS violation_count
FROM checks WHERE rule IS NOT NULL"""

DUPLICATE_QUALITY_RECORDS = f"""
SELECT record_id, min(record_id) OVER copies AS first_record_id, count(*) OVER copies AS group_size
FROM quality_records WINDOW copies AS (PARTITION BY {FEATURES}, quality_label)
QUALIFY record_id > first_record_id"""

CHECK_LABELS = f"""
WITH {CLASSES_CTE},
counts AS (
    SELECT coalesce(quality_label, label) AS quality_label, count(record_id) AS record_count
    FROM (FROM quality_records WHERE quality_label IS NOT NULL)
    FULL JOIN classes ON label = quality_label
    GROUP BY 1)
SELECT *, coalesce(record_count / nullif(sum(record_count) OVER (), 0), 0) AS share,
       CASE WHEN quality_label NOT IN {LABELS} THEN 'UNKNOWN_LABEL'
            WHEN record_count = 0 THEN 'MISSING_CLASS' END AS code
FROM counts"""

_VIOLATION_COUNTS = f"""count(*) AS record_count,
    {render_per_feature("count(*) FILTER ({name} IS NULL OR isnan(CAST({name} AS DOUBLE)))", " + ")}
        + count(*) FILTER (quality_label IS NULL) AS missing_value_count,
    count(*) - count(DISTINCT ({FEATURES}, quality_label)) AS duplicate_row_count,
    count(*) - count(*) FILTER ({ALL_FEATURES_IN_RANGE} AND quality_label IN {LABELS}) AS invalid_record_count"""

_ERROR_CODES_EXPR = f"""list_filter([
        if(count(*) = 0, 'EMPTY_DATASET', NULL),
        if(count(*) < 30, 'INSUFFICIENT_ROWS', NULL),
        if(invalid_record_count > 0, 'INVALID_RECORD', NULL),
        if(count(DISTINCT quality_label) FILTER (quality_label IN {LABELS}) < 3, 'MISSING_CLASS',
         NULL),
        if(missing_value_count > 0, 'MISSING_VALUES', NULL),
        if(count(*) FILTER (quality_label NOT IN {LABELS}) > 0, 'UNKNOWN_LABEL', NULL)
    ], lambda code: code IS NOT NULL) AS error_codes"""

VALIDATE_RECORDS_BY_DATASET = f"""
SELECT *, len(error_codes) = 0 AS valid
FROM (SELECT dataset_id, {_VIOLATION_COUNTS}, {_ERROR_CODES_EXPR} FROM quality_records GROUP BY dataset_id)"""

VALIDATE_QUALITY_RECORDS = f"""
SELECT *, len(error_codes) = 0 AS valid
FROM (SELECT {_VIOLATION_COUNTS},
             count(*) FILTER (quality_label NOT IN {LABELS}) AS unknown_label_count,
             count(*) FILTER (quality_label = 'GOOD') AS good_count,
             count(*) FILTER (quality_label = 'ACCEPTABLE') AS acceptable_count,
             count(*) FILTER (quality_label = 'POOR') AS poor_count, {_ERROR_CODES_EXPR}
      FROM quality_records)"""

CHECK_TRAINING_INPUTS = f"""
WITH {SPLIT_ASSIGNMENT_CTE},
padded AS (
    FROM (VALUES ('train'), ('validation'), ('test')) AS splits(split_name)
    LEFT JOIN assigned USING (split_name)),
counts AS (
    SELECT split_name, feature_name AS column_name, count(record_id) AS record_count,
           count(record_id) FILTER (x IS NULL OR isnan(x)) AS missing_count,
           count(*) FILTER (isinf(x)) AS infinite_count, CAST(NULL AS BIGINT) AS class_count
    FROM ({build_unpivot_query("padded")}) GROUP BY split_name, feature_name
    UNION ALL
    SELECT split_name, 'quality_label', count(record_id), count(record_id) - count(quality_label),
           0,
           count(DISTINCT quality_label)
    FROM padded GROUP BY split_name)
SELECT *, record_count > 0 AND missing_count = 0 AND infinite_count = 0
          AND NOT (split_name = 'train' AND column_name = 'quality_label' AND class_count < 2)
              AS usable
FROM counts"""
