"""DuckDB reference queries for the table profiling jobs."""

from gradewatch.plans.scoring_sql import SERVING_MODEL_CTE, build_scoring_query
from gradewatch.plans.shared_sql import (
    FEATURES,
    build_unpivot_query,
    render_per_feature,
    is_json_object,
)

# Per table: double columns, other columns, primary key, foreign key, parent key query, time column.
_TABLES = {
    "lineitem": (
        "l_quantity l_extendedprice l_discount l_tax",
        "l_orderkey l_partkey l_suppkey l_linenumber l_returnflag l_linestatus l_shipdate",
        "l_orderkey l_linenumber",
        "l_orderkey",
        "SELECT o_orderkey FROM orders",
        "l_shipdate",
    ),
    "orders": (
        "o_totalprice",
        "o_orderkey o_custkey o_orderstatus o_orderdate o_orderpriority",
        "o_orderkey",
        "o_custkey",
        "SELECT c_custkey FROM customer",
        "o_orderdate",
    ),
    "events": (
        "value",
        "event_id ts user_id event_type props",
        "event_id",
        "user_id",
        "SELECT c_custkey FROM customer",
        "ts",
    ),
}


def _build_profile_query(
    table: str,
    measured_at: str,
    invalid_type_expr: str = "NULL",
    changes: int = 0,
    part: str = "0",
) -> str:
    """Build a query that computes data quality metrics grouped by ``part``.

    ``invalid_type_expr`` evaluates to null for rows that are not type-checked.
    """
    (
        double_columns,
        other_columns,
        primary_key,
        foreign_key,
        parent_keys_query,
        time_column,
    ) = _TABLES[table]
    double_columns = double_columns.split()
    other_columns = other_columns.split()
    primary_key = primary_key.split()
    columns = double_columns + other_columns
    return f"""
    WITH parted AS (SELECT *, {part} AS part, {foreign_key} IN ({parent_keys_query}) AS found
          FROM {table}),
    fenced AS (
        SELECT part, x, quantile_cont(x, 0.25) OVER one AS q1, quantile_cont(x, 0.75) OVER one AS q3
        FROM ({build_unpivot_query("parted", double_columns)}) WHERE isfinite(x)
        WINDOW one AS (PARTITION BY part, feature_name))
    SELECT part, count(*) AS row_count, CAST({len(columns)} AS BIGINT) AS column_count,
           ({render_per_feature("count(*) FILTER ({name} IS NULL)", " + ", columns)}
            + {render_per_feature("count(*) FILTER (isnan({name}))", " + ", double_columns)})
               / (count(*) * {len(columns)}) AS missing_value_ratio,
           (count(*) - count(DISTINCT ({", ".join(columns)}))) / count(*) AS duplicate_row_ratio,
           coalesce(avg(CAST({invalid_type_expr} AS INTEGER)), 0) AS invalid_type_ratio,
           count(DISTINCT ({", ".join(primary_key)})) FILTER ({render_per_feature("{name} IS NOT NULL", " AND ", primary_key)})
               / count(*) AS primary_key_uniqueness,
           coalesce(count(*) FILTER (found) / nullif(count({foreign_key}), 0), 1)
               AS foreign_key_match_ratio,
           CAST({changes} AS BIGINT) AS schema_change_count,
           (SELECT coalesce(avg(CAST(x < q1 - 1.5 * (q3 - q1)
               OR x > q3 + 1.5 * (q3 - q1) AS INTEGER)), 0)
            FROM fenced WHERE fenced.part IS NOT DISTINCT FROM parted.part) AS outlier_ratio,
           greatest((epoch_us({measured_at}) - epoch_us(max({time_column}))) / 3.6e9, 0)
               AS freshness_delay_hours
    FROM parted GROUP BY part"""


_SNAPSHOT_TIMESTAMP = "TIMESTAMP '2002-01-01'"
_NON_INTEGER_QUANTITY = (
    "if(isnan(l_quantity), NULL, isinf(l_quantity) OR l_quantity != floor(l_quantity))"
)
_INVALID_JSON_PROPS = f"if(props IS NULL, NULL, NOT {is_json_object('props')})"

PROFILE_TABLE = f"SELECT {FEATURES} FROM ({_build_profile_query('lineitem', _SNAPSHOT_TIMESTAMP, _NON_INTEGER_QUANTITY, changes=3)})"

PROFILE_EVENTS_BY_DAY = f"""
SELECT part AS event_date, * EXCLUDE (part, column_count, schema_change_count)
       REPLACE (if(part IS NULL, NULL, freshness_delay_hours) AS freshness_delay_hours)
FROM ({_build_profile_query("events", "part + INTERVAL 1 DAY", _INVALID_JSON_PROPS, part="CAST(ts AS DATE)")})"""

PROFILE_AND_SCORE_TABLES = f"""
WITH {SERVING_MODEL_CTE},
profiles AS (
    SELECT 'lineitem' AS table_name, * FROM ({_build_profile_query("lineitem", _SNAPSHOT_TIMESTAMP)})
    UNION ALL SELECT 'orders', * FROM ({_build_profile_query("orders", _SNAPSHOT_TIMESTAMP)})
    UNION ALL SELECT 'events', * FROM ({_build_profile_query("events", "TIMESTAMP '2024-01-31'")}))
SELECT table_name, {FEATURES}, prediction, confidence FROM ({build_scoring_query("profiles")})"""
