"""DuckDB SQL queries that reproduce the results of the CSV upload jobs."""

from gradewatch.plans.shared_sql import (
    CLASSES_CTE,
    LABELS,
    FEATURE_RANGES_CTE,
    render_per_feature,
    is_number,
)

_UPLOAD_PARSING_CTES = rf"""
WITH {FEATURE_RANGES_CTE}, {CLASSES_CTE},
expected AS (SELECT feature_name AS name FROM ranges UNION ALL SELECT 'quality_label'),
filled AS (
    SELECT upload_id, line_no, line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"{{2}})*"|[^,]*),', 1) AS raw_cells
    FROM upload_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')),
unquoted AS (
    SELECT upload_id, line_no, is_header, place,
           CASE WHEN regexp_full_match(raw, '"([^"]|"{{2}})*"')
                THEN replace(raw[2:-2], repeat('"', 2), '"') ELSE raw END AS content
    FROM (SELECT *, unnest(raw_cells) AS raw, generate_subscripts(raw_cells, 1) AS place
          FROM filled)),
header AS (
    SELECT upload_id, content AS name, min(place) AS place FROM unquoted WHERE is_header
    GROUP BY ALL),
cells AS (
    SELECT upload_id, line_no, name, low, high, whole, content,
           CASE WHEN content NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
                THEN content END AS text,
           CASE WHEN {is_number("text")} THEN CAST(text AS DOUBLE) END AS x,
           coalesce(NOT whole AND x IS NOT NULL OR isfinite(x) AND x = floor(x), false)
               AS well_typed
    FROM (SELECT upload_id, line_no FROM filled WHERE NOT is_header)
    JOIN header USING (upload_id)
    LEFT JOIN unquoted USING (upload_id, line_no, place)
    LEFT JOIN ranges ON feature_name = name),
data_rows AS (
    SELECT upload_id, line_no, list(text ORDER BY name) AS texts,
           count(*) - count(text) AS missing_cells,
           count(text) FILTER (low IS NOT NULL) AS feature_cells,
           count(text) FILTER (low IS NOT NULL AND NOT well_typed) AS ill_typed_cells,
           max(text) FILTER (name = 'quality_label') AS label,
           count(*) FILTER (well_typed AND x BETWEEN low AND high) = 10
               AND coalesce(label IN {LABELS}, false) AS sound
    FROM cells GROUP BY upload_id, line_no),
files AS (
    SELECT upload_id, count(line_no) AS row_count,
           (SELECT count(*) FROM header WHERE upload_id = u.upload_id) AS column_count,
           CAST(coalesce(sum(missing_cells), 0) AS BIGINT) AS missing_value_count,
           count(line_no) - count(DISTINCT texts) AS duplicate_row_count,
           (SELECT 11 - count(*) FROM header JOIN expected USING (name)
            WHERE upload_id = u.upload_id) AS missing_column_count,
           (SELECT count(*) FROM header ANTI JOIN expected USING (name)
            WHERE upload_id = u.upload_id) AS unexpected_column_count,
           count(*) FILTER (NOT sound) AS unsound_count,
           count(*) FILTER (label = 'GOOD') AS good_count,
           count(*) FILTER (label = 'ACCEPTABLE') AS acceptable_count,
           count(*) FILTER (label = 'POOR') AS poor_count,
           coalesce(sum(ill_typed_cells) / nullif(sum(feature_cells), 0), 0) AS invalid_type_ratio
    FROM (SELECT DISTINCT upload_id FROM upload_lines) AS u LEFT JOIN data_rows USING (upload_id)
    GROUP BY upload_id)"""

VALIDATE_DATASET_FILES = f"""{_UPLOAD_PARSING_CTES}
SELECT upload_id,
       missing_column_count + missing_value_count + unsound_count = 0 AND row_count >= 30
           AND least(good_count, acceptable_count, poor_count) > 0 AS valid,
       row_count, column_count, missing_value_count, duplicate_row_count, missing_column_count,
       unexpected_column_count,
       if(missing_column_count = 0, unsound_count, 0) AS invalid_record_count,
       good_count, acceptable_count, poor_count
FROM files"""

DATASET_FILE_ISSUES = f"""{_UPLOAD_PARSING_CTES},
issues(upload_id, code, subject, issue_count) AS (
    SELECT upload_id, 'UNEXPECTED_COLUMN', name, 1 FROM header ANTI JOIN expected USING (name)
    UNION SELECT upload_id, 'MISSING_COLUMN', name, 1
          FROM (SELECT * FROM files, expected) ANTI JOIN header USING (upload_id, name)
    UNION SELECT upload_id, 'DUPLICATE_ROWS', '', duplicate_row_count FROM files
    UNION SELECT upload_id, 'MISSING_VALUES', '', missing_value_count FROM files
    UNION SELECT upload_id, 'INVALID_RECORD', '', unsound_count FROM files
    WHERE missing_column_count = 0
    UNION SELECT upload_id, 'UNKNOWN_LABEL', label, 1 FROM data_rows WHERE label NOT IN {LABELS}
    UNION SELECT upload_id, 'MISSING_CLASS', label, 1
          FROM (SELECT * FROM header, classes WHERE name = 'quality_label')
          ANTI JOIN data_rows USING (upload_id, label)
    UNION SELECT upload_id, 'INSUFFICIENT_ROWS', '', 1 FROM files WHERE row_count < 30
    UNION SELECT upload_id, 'EMPTY_DATASET', '', 1 FROM files WHERE row_count = 0)
SELECT upload_id, code, subject,
       if(code IN ('UNEXPECTED_COLUMN', 'DUPLICATE_ROWS'), 'WARNING', 'ERROR') AS severity,
       issue_count
FROM issues WHERE issue_count > 0"""

READ_QUALITY_CSV = f"""{_UPLOAD_PARSING_CTES}
SELECT upload_id, line_no, {render_per_feature("max(x) FILTER (name = '{name}') AS {name}")},
       max(text) FILTER (name = 'quality_label') AS quality_label,
       CAST(count(text) FILTER (low IS NOT NULL AND x IS NULL) AS INTEGER) AS unparsable_count
FROM cells GROUP BY upload_id, line_no"""

PROFILE_UPLOADED_FILES = f"""{_UPLOAD_PARSING_CTES}
SELECT upload_id, row_count, column_count,
       coalesce(missing_value_count / nullif(row_count * column_count, 0), 0)
           AS missing_value_ratio,
       coalesce(duplicate_row_count / nullif(row_count, 0), 0) AS duplicate_row_ratio,
       invalid_type_ratio, missing_column_count + unexpected_column_count AS schema_change_count
FROM files"""

INVALID_UPLOAD_ROWS = f"""{_UPLOAD_PARSING_CTES}
SELECT upload_id, line_no, name AS column_name,
       CASE WHEN text IS NULL THEN 'MISSING'
            WHEN name = 'quality_label' THEN if(text IN {LABELS}, NULL, 'UNKNOWN_LABEL')
            WHEN x IS NULL THEN 'NOT_A_NUMBER' WHEN NOT well_typed THEN 'NOT_WHOLE'
            WHEN x < low THEN 'BELOW_MINIMUM' WHEN x > high THEN 'ABOVE_MAXIMUM' END AS rule,
       content AS cell_text
FROM cells JOIN expected USING (name) JOIN files USING (upload_id)
WHERE missing_column_count = 0 AND rule IS NOT NULL"""

IMPORT_VALID_UPLOADS = f"""
SELECT record_id, CAST(NULL AS BIGINT) AS upload_id, CAST(NULL AS BIGINT) AS line_no,
       {render_per_feature("CAST({name} AS DOUBLE) AS {name}")}, quality_label
FROM quality_records
UNION ALL
SELECT (SELECT coalesce(max(record_id), 0) FROM quality_records)
           + row_number() OVER (ORDER BY upload_id, line_no),
       * EXCLUDE (unparsable_count)
FROM ({READ_QUALITY_CSV})
WHERE upload_id IN (SELECT upload_id FROM ({VALIDATE_DATASET_FILES}) WHERE valid)"""
