"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries hardcode the default settings and use the simplest logic for each result, so they
verify the Spark jobs independently instead of mirroring them. Constants whose SQL starts with a
name and ``AS`` are CTE definitions for a ``WITH`` clause.
"""

from collections.abc import Iterable

from gradewatch.schema import QUALITY_SCHEMA

LABELS = "('GOOD', 'ACCEPTABLE', 'POOR')"
LOG_DATE = "CAST(make_timestamp(epoch_us(logged_at)) AS DATE)"
LOG_HOUR = "to_timestamp(floor(epoch(logged_at) / 3600) * 3600)"


def render_per_feature(
    template: str,
    separator: str = ", ",
    names: Iterable[str] = QUALITY_SCHEMA.feature_names,
) -> str:
    """Render ``template`` for each feature and join the results with ``separator``.

    ``{name}`` is the feature name and ``{number}`` is its 1-based index.
    """
    indexed_names = enumerate(names, start=1)
    return separator.join(
        template.format(name=name, number=index) for index, name in indexed_names
    )


def build_unpivot_query(
    table: str, names: Iterable[str] = QUALITY_SCHEMA.feature_names
) -> str:
    """Build a query that unpivots the features of ``table`` into ``feature_name`` and ``x``."""
    template = f"SELECT *, '{{name}}' AS feature_name, CAST({{name}} AS DOUBLE) AS x FROM {table}"
    return render_per_feature(template, " UNION ALL ", names)


def is_number(column: str) -> str:
    """Return a SQL predicate that checks whether ``column`` holds a numeric string."""
    return rf"regexp_full_match({column}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def is_json_object(column: str) -> str:
    """Return a SQL predicate that checks whether ``column`` holds one strictly valid JSON object.

    DuckDB accepts NaN and trailing commas, so these are rejected explicitly.
    """
    masked_json = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""coalesce(json_valid({column}) AND regexp_matches({column}, '^\s*\{{')
        AND NOT regexp_matches({masked_json}, '(?i)nan|inf|,\s*[\]}}]'), false)"""


def build_json_members_query(table: str, key_columns: str, json_column: str) -> str:
    """Build a query that explodes the JSON objects in ``json_column`` into one row per key.

    Duplicate keys keep their last value. ``number`` holds the value as a double if it is numeric.
    """
    return f"""
    SELECT {key_columns}, member.key, member.type, member.value, member.value ->> '$' AS text,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR member.type = 'VARCHAR' AND {is_number("text")}
                THEN CAST(text AS DOUBLE) END AS number
    FROM {table}, json_each({json_column}) AS member
    QUALIFY row_number() OVER (PARTITION BY {key_columns}, member.key ORDER BY member.id DESC) = 1"""


def build_metrics_query(table: str, group_keys: str, label_column: str) -> str:
    """Build a query for the classification metrics of ``table``, grouped by ``group_keys``."""

    def build_class_metric(template: str, label: str) -> str:
        count_exprs = {
            "hits": f"count(*) FILTER ({label_column} = '{label}' AND prediction = '{label}')",
            "support": f"count(*) FILTER ({label_column} = '{label}')",
            "predicted": f"count(*) FILTER (prediction = '{label}')",
        }
        return f"coalesce({template.format(**count_exprs)}, 0)"

    def build_macro_average(template: str) -> str:
        return f"({' + '.join(build_class_metric(template, label) for label in QUALITY_SCHEMA.labels)}) / 3"

    recall_template = "{hits} / nullif({support}, 0)"
    return f"""
    SELECT {group_keys}, count(*) AS prediction_count, count(DISTINCT record_id) AS record_count,
           bool_and(coalesce({label_column} IN {LABELS} AND prediction IN {LABELS}, false)) AS usable,
           count(*) FILTER ({label_column} = prediction) / count(*) AS accuracy,
           {build_macro_average("{hits} / nullif({predicted}, 0)")} AS precision_macro,
           {build_macro_average(recall_template)} AS recall_macro,
           {build_macro_average("2 * {hits} / nullif({support} + {predicted}, 0)")} AS f1_macro,
           {build_class_metric(recall_template, "POOR")} AS poor_recall,
           usable AND round(f1_macro, 9) >= 0.80 AND round(poor_recall, 9) >= 0.85 AS passed
    FROM {table} GROUP BY {group_keys}"""


FEATURES = render_per_feature("{name}")
ALL_FEATURES_FINITE = render_per_feature("isfinite(CAST({name} AS DOUBLE))", " AND ")

_FEATURE_BOUNDS = [
    (
        field.name,
        field.minimum,
        f"CAST('{field.maximum or 'inf'}' AS DOUBLE)",
        field.whole,
    )
    for field in QUALITY_SCHEMA.features
]
ALL_FEATURES_IN_RANGE = " AND ".join(
    f"{name} BETWEEN {low} AND {high}" for name, low, high, _ in _FEATURE_BOUNDS
)
FEATURE_RANGES_CTE = "ranges(feature_name, low, high, whole) AS (VALUES {})".format(
    ", ".join(
        f"('{name}', {low}, {high}, {is_integer})"
        for name, low, high, is_integer in _FEATURE_BOUNDS
    )
)
CLASSES_CTE = (
    "classes(label, label_no) AS (VALUES ('GOOD', 1), ('ACCEPTABLE', 2), ('POOR', 3))"
)

SPLIT_ASSIGNMENT_CTE = f"""assigned AS (
    SELECT *, CASE WHEN (record_id % 20 + 20) % 20 <= 13 THEN 'train'
                   WHEN (record_id % 20 + 20) % 20 <= 16 THEN 'validation'
                   ELSE 'test' END AS split_name,
           {ALL_FEATURES_FINITE} AND {ALL_FEATURES_IN_RANGE} AND quality_label IN {LABELS} AS trainable
    FROM quality_records)"""

MEAN_METRICS = """avg(confidence) FILTER (success) AS average_confidence,
    avg(latency_seconds) AS average_latency_seconds"""
PREDICTED_CLASS_COUNTS = """count(*) FILTER (success AND prediction = 'GOOD') AS good_count,
    count(*) FILTER (success AND prediction = 'ACCEPTABLE') AS acceptable_count,
    count(*) FILTER (success AND prediction = 'POOR') AS poor_count"""
OUTCOME_COUNTS = """count(success) AS total_count, count(*) FILTER (success) AS successful_count,
    count(*) FILTER (NOT success) AS failed_count,
    coalesce(avg(CAST(success AS INTEGER)), 0) AS success_rate"""
