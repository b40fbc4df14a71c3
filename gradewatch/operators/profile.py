"""Table profiling: computes the ten data quality metrics used for grading."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from gradewatch.functions import sql
from gradewatch.functions.hashing import fingerprint
from gradewatch.functions.numeric import (
    finite_or_null,
    missing_count,
    safe_divide,
    total,
)
from gradewatch.functions.times import HOUR_SECONDS, as_instant, seconds_between
from gradewatch.operators.grouping import Census, aggregate_in_shards, task_count
from gradewatch.operators.joins import lookup_join
from gradewatch.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    unpivot_finite_values,
)
from gradewatch.session import materialize

# An outlier lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# 2 ** 16 HyperLogLog registers estimate a distinct count with a standard error of 0.4%.
_DISTINCT_SKETCH_BITS = 16

_IS_OUTLIER = f"""value < q1 - {sql.double(IQR_MULTIPLIER)} * (q3 - q1)
                  OR value > q3 + {sql.double(IQR_MULTIPLIER)} * (q3 - q1)"""

_COUNT_COLUMNS = (
    "row_count",
    "missing_cells",
    "typed_cells",
    "ill_typed_cells",
    "distinct_rows",
    "distinct_keys",
    "referring_rows",
    "matched_rows",
    "finite_cells",
    "outliers",
)

# Key kinds: primary key, primary key containing a null, foreign key and parent table key.
_PRIMARY, _INCOMPLETE, _FOREIGN, _PARENT = range(4)


@dataclass(frozen=True)
class ForeignKey:
    """Columns whose values should exist in ``parent``, which has only the referenced columns."""

    columns: Sequence[str]
    parent: DataFrame


@dataclass(frozen=True)
class Expectations:
    """The constraints and schema that a table is expected to satisfy.

    ``type_checks`` maps columns to predicates that test whether a value fits its declared type.
    ``baseline`` is the table's previous schema, mapping columns to types such as ``"bigint"``.
    """

    primary_key: Sequence[str]
    time_column: str
    foreign_key: ForeignKey | None = None
    type_checks: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    baseline: Mapping[str, str] | None = None


def castable_to(type_name: str) -> Callable[[str], Column]:
    """Return a type check that accepts values Spark can cast to a type, such as ``"date"``."""
    return lambda name: F.isnotnull(F.col(sql.quoted(name)).try_cast(type_name))


def count_schema_changes(types: Mapping[str, str], baseline: Mapping[str, str]) -> int:
    """Count the columns that were added, were removed or changed type."""
    return sum(types.get(name) != baseline.get(name) for name in {*types, *baseline})


def profile(
    df: DataFrame,
    expectations: Expectations,
    measured_at: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quality metrics for the whole table or per group; ``by`` columns are not profiled.

    One pass over the keys finds the row count and the hot keys. Once the quartiles are also known,
    profiling takes two scans: one of all columns and one of the keys. A large table with heavily
    duplicated rows or hot keys takes more.
    Outliers are pooled over the floating-point columns. Freshness is null without a timestamp.
    """
    columns = [column for column in df.schema if column.name not in by]
    keys = _stack_keys(df, expectations, by)
    key_names = [name for name in keys.columns if name not in (*by, "_kind")]
    key_stats = Census.take(keys, key_names, F.col("_kind"))
    partial_counts = _row_counts(df, key_stats, expectations, by).unionByName(
        _key_counts(keys, key_names, key_stats, expectations, by),
        allowMissingColumns=True,
    )
    counts = partial_counts.groupBy(*by).agg(
        F.max("newest").alias("newest"),
        *[
            (total(F.col(n)) if n in partial_counts.columns else F.lit(0)).alias(n)
            for n in _COUNT_COLUMNS
        ],
    )

    types = {column.name: column.dataType.simpleString() for column in columns}
    schema_changes = (
        0
        if expectations.baseline is None
        else count_schema_changes(types, expectations.baseline)
    )
    delay_hours = (
        seconds_between(as_instant(counts.schema["newest"]), measured_at) / HOUR_SECONDS
    )
    return counts.select(
        *by,
        "row_count",
        F.expr(f"{len(columns)}L AS column_count"),
        safe_divide("missing_cells", F.expr(f"row_count * {len(columns)}")).alias(
            "missing_value_ratio"
        ),
        safe_divide(F.expr("row_count - distinct_rows"), "row_count").alias(
            "duplicate_row_ratio"
        ),
        safe_divide("ill_typed_cells", "typed_cells").alias("invalid_type_ratio"),
        safe_divide("distinct_keys", "row_count", 1).alias("primary_key_uniqueness"),
        safe_divide("matched_rows", "referring_rows", 1).alias(
            "foreign_key_match_ratio"
        ),
        F.expr(f"{schema_changes}L AS schema_change_count"),
        safe_divide("outliers", "finite_cells").alias("outlier_ratio"),
        F.when(delay_hours < 0, 0.0)
        .otherwise(delay_hours)
        .alias("freshness_delay_hours"),
    )


def _all_not_null(names: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{sql.quoted(name)} IS NOT NULL" for name in names))


def _row_counts(
    df: DataFrame, key_stats: Census, expectations: Expectations, by: Sequence[str]
) -> DataFrame:
    """Return row and cell counts per distinct row, shuffling its hash instead of its values."""
    columns = [column for column in df.schema if column.name not in by]
    row_count = key_stats.row_count(_PRIMARY, _INCOMPLETE)
    count_exprs = {"row_count": F.lit(1), "missing_cells": missing_count(columns)}
    is_present = {
        name: missing_count([df.schema[name]]) == 0 for name in expectations.type_checks
    }
    count_exprs["typed_cells"] = _count_true(is_present.values())
    count_exprs["ill_typed_cells"] = _count_true(
        is_present[name] & ~type_check(name)
        for name, type_check in expectations.type_checks.items()
    )
    if float_columns := [
        c.name for c in columns if isinstance(c.dataType, (DoubleType, FloatType))
    ]:
        df = _with_outlier_bounds(df, row_count, float_columns, by)
        values = list(map(finite_or_null, float_columns))
        count_exprs["finite_cells"] = _count_true(map(F.isnotnull, values))
        count_exprs["outliers"] = _count_true(
            ~value.between(F.col(f"_low_{index}"), F.col(f"_high_{index}"))
            for index, value in enumerate(values)
        )
    row_hash = fingerprint(column.name for column in columns)
    hashed = df.select(
        *by,
        row_hash["high"].alias("_high"),
        row_hash["low"].alias("_low"),
        F.col(sql.quoted(expectations.time_column)).alias("newest"),
        *(count.alias(name) for name, count in count_exprs.items()),
    )
    keys = [*by, "_high", "_low"]
    aggregates = [
        F.max("newest").alias("newest"),
        *(F.sum(name).alias(name) for name in count_exprs),
    ]
    # Duplicate rows share a primary key, so only look for hot row hashes if a primary key is hot.
    hot_hashes = None if key_stats.hot_keys(_PRIMARY, _INCOMPLETE) else []
    counts = aggregate_in_shards(
        hashed,
        keys,
        row_count,
        lambda sharded: sharded.groupBy("_shard", *keys).agg(*aggregates),
        hot_hashes,
    )
    return counts.select(*by, "newest", *count_exprs, F.lit(1).alias("distinct_rows"))


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def _with_outlier_bounds(
    df: DataFrame, row_count: int, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``_low_i`` and ``_high_i``, the outlier bounds for column i."""
    margin = f"{sql.double(IQR_MULTIPLIER)} * (quantiles[3] - quantiles[1])"
    bound_exprs = {
        "low": f"quantiles[1] - {margin}",
        "high": f"quantiles[3] + {margin}",
    }
    aggregates = [
        F.expr(f"max(if(column_no = {index}, {bound}, NULL)) AS _{side}_{index}")
        for index in range(len(columns))
        for side, bound in bound_exprs.items()
    ]
    group_bounds = (
        exact_quantiles(df, columns, 4, by=by, row_count=row_count)
        .groupBy(*by)
        .agg(*aggregates)
    )
    if by:
        return lookup_join(df, materialize(group_bounds), by, "left")
    bounds = group_bounds.first().asDict()
    return df.withColumns(
        {name: F.lit(value).cast("double") for name, value in bounds.items()}
    )


def _stack_keys(
    df: DataFrame, expectations: Expectations, by: Sequence[str]
) -> DataFrame:
    """Return a row for every primary key, foreign key and parent key, tagged with its ``_kind``.

    Primary keys are stored in ``_own_i``. Foreign and parent keys are stored in ``_parent_i`` and
    are dropped if they contain a null. The ``by`` columns are null for parent keys.
    """
    pk_columns = {
        f"_own_{i}": F.col(sql.quoted(name))
        for i, name in enumerate(expectations.primary_key)
    }
    pk_kind = F.when(_all_not_null(expectations.primary_key), _PRIMARY).otherwise(
        _INCOMPLETE
    )
    foreign_key = expectations.foreign_key
    if foreign_key is None:
        return df.select(*by, *pk_columns.values(), pk_kind).toDF(
            *by, *pk_columns, "_kind"
        )

    is_pk = F.col("_is_own")
    fk_columns = {
        f"_parent_{i}": F.col(sql.quoted(name))
        for i, name in enumerate(foreign_key.columns)
    }
    keys = (
        df.withColumn("_is_own", F.explode(F.lit([True, False])))
        .filter(is_pk | _all_not_null(foreign_key.columns))
        .select(
            *by,
            *(F.when(is_pk, value).alias(key) for key, value in pk_columns.items()),
            *(F.when(~is_pk, value).alias(key) for key, value in fk_columns.items()),
            F.when(is_pk, pk_kind).otherwise(_FOREIGN).alias("_kind"),
        )
    )
    parent_keys = foreign_key.parent.toDF(*fk_columns).filter(
        _all_not_null(list(fk_columns))
    )
    null_columns = [F.lit(None).alias(name) for name in (*by, *pk_columns)]
    return keys.union(parent_keys.select(*null_columns, *fk_columns, F.lit(_PARENT)))


def _key_counts(
    keys: DataFrame,
    key_names: Sequence[str],
    key_stats: Census,
    expectations: Expectations,
    by: Sequence[str],
) -> DataFrame:
    """Count distinct primary keys, rows with a foreign key, and rows with a matching parent key.

    All keys are counted in one aggregation, which matches foreign to parent keys without a join.
    """
    kind = F.col("_kind")
    kinds = (_PRIMARY, _FOREIGN, _PARENT)
    keys = keys.filter(kind != _INCOMPLETE)
    row_count = key_stats.row_count(*kinds)
    hot_hashes = key_stats.hot_keys(*kinds)
    if expectations.foreign_key is None:
        distinct_keys = aggregate_in_shards(
            keys.drop("_kind"), key_names, row_count, DataFrame.distinct, hot_hashes
        )
        return distinct_keys.select(*by, F.lit(1).alias("distinct_keys"))

    def aggregate_keys(sharded: DataFrame) -> DataFrame:
        per_key = sharded.groupBy("_shard", *by, *key_names).agg(
            F.count_if(kind == _FOREIGN).alias("referring_rows"),
            F.bool_or(kind == _PARENT).alias("_found"),
        )
        if not by:
            return per_key
        # A parent key matches foreign keys in every group.
        key_window = Window.partitionBy("_shard", *key_names)
        return per_key.withColumn("_found", F.bool_or("_found").over(key_window))

    if by and task_count(keys.sparkSession, row_count) > 1:
        # When sharded, the window and the aggregation share a task, so halve the keys per task.
        row_count *= 2
    counts = aggregate_in_shards(
        keys, key_names, row_count, aggregate_keys, hot_hashes
    ).select(
        *by,
        F.expr("int(_own_0 IS NOT NULL) AS distinct_keys"),
        "referring_rows",
        F.expr("if(_found, referring_rows, 0) AS matched_rows"),
    )
    # Drop parent-only rows so that they do not form a group of their own.
    return counts.filter("distinct_keys + referring_rows > 0")


def estimate_profile(
    df: DataFrame, columns: Sequence[str], primary_key: Sequence[str]
) -> DataFrame:
    """Estimate each column's quartiles and outlier count, plus primary key uniqueness.

    Takes two scans and shuffles only sketches and counts.
    """
    key_hash = F.when(
        _all_not_null(primary_key), F.xxhash64(*map(sql.quoted, primary_key))
    )
    distinct_keys = F.hll_sketch_estimate(
        F.hll_sketch_agg(key_hash, _DISTINCT_SKETCH_BITS)
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(missing_count([df.schema[name]]) > 0).alias("missing_count"),
            F.count(finite_or_null(name)).alias("finite_count"),
            approximate_quantiles(finite_or_null(name), 4).alias("quartiles"),
        )
        for name in columns
    ]
    table_stats = df.agg(
        F.count("*").alias("row_count"),
        F.least(safe_divide(distinct_keys, F.count("*"), 1), F.lit(1.0)).alias(
            "primary_key_uniqueness"
        ),
        F.array(*column_stats).alias("columns"),
    )
    sketches = materialize(
        table_stats.selectExpr(
            "*", "posexplode(columns) AS (column_no, sketch)"
        ).selectExpr(
            "column_no",
            "sketch.column_name",
            "row_count",
            "sketch.missing_count",
            "sketch.finite_count",
            "sketch.quartiles[0] AS q1",
            "sketch.quartiles[2] AS q3",
            "primary_key_uniqueness",
        )
    )
    # Both broadcast tables have at most one row per column.
    outlier_counts = (
        unpivot_finite_values(df, columns)
        .join(F.broadcast(sketches), "column_no")
        .filter(_IS_OUTLIER)
        .groupBy("column_no")
        .count()
    )
    return sketches.join(F.broadcast(outlier_counts), "column_no", "left").select(
        *["column_name", "row_count", "missing_count", "finite_count", "q1", "q3"],
        F.expr("coalesce(count, 0) AS outlier_count"),
        "primary_key_uniqueness",
    )
