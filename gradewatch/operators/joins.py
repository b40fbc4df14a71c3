"""Many-to-one joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    VariantType,
)

from gradewatch.functions import sql
from gradewatch.functions.numeric import total
from gradewatch.session import BROADCAST_BYTES, TASK_ROWS, materialize, get_size_limit

# Limits on hot keys and on salt buckets per key. A key beyond the limit accounts for under 0.01%
# of the rows, as does each bucket of a key that is split into this many.
_HOT_KEYS = _MOST_PIECES = 10_000

# Per-row overhead of a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 80

_size_bytes_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{sql.quoted(key)} <=> {sql.quoted(alias)}"
        for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def _estimate_value_bytes(column: StructField) -> str:
    """Return SQL estimating a value's size in a hash table. Nested values are sized as JSON."""
    name = sql.quoted(column.name)
    if isinstance(column.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(column.dataType, AtomicType):
        return "16L"
    return f"16L + coalesce(octet_length(to_json({name})), 0)"


def _is_scalar_column(column: StructField) -> bool:
    return isinstance(column.dataType, AtomicType) and not isinstance(
        column.dataType, VariantType
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast limit. The size is cached per DataFrame."""
    if df not in _size_bytes_cache:
        row_bytes = (
            F.expr(" + ".join(map(_estimate_value_bytes, df.schema)))
            + _ROW_OVERHEAD_BYTES
        )
        _size_bytes_cache[df] = df.agg(total(row_bytes)).first()[0]
    return _size_bytes_cache[df] <= get_size_limit(df.sparkSession, BROADCAST_BYTES)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one row, or a few, per key.

    A small lookup table is broadcast to avoid shuffling ``df``. Otherwise the rows of each hot key
    are salted across several tasks. ``lookup`` is read more than once, so materialize it first if
    it is expensive. ``frequency`` can name a ``lookup`` column with the approximate row count of
    each key in ``df``, which avoids counting again.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), keys, how)

    rows_per_task = get_size_limit(df.sparkSession, TASK_ROWS)
    count_source, rows_per_key = (
        (lookup, F.max(frequency)) if frequency else (df, F.count("*"))
    )
    num_buckets = F.least(
        F.ceil(rows_per_key / rows_per_task), F.lit(_MOST_PIECES)
    ).cast("int")
    hot_keys = (
        count_source.groupBy(*keys)
        .agg(num_buckets.alias("_pieces"))
        .filter("_pieces > 1")
    )
    hot_keys = F.broadcast(
        materialize(hot_keys.orderBy(F.desc("_pieces")).limit(_HOT_KEYS))
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return (
            null_safe_join(side, hot_keys, keys, "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_pieces")
        )

    # Hashing the values spreads the rows of one partition, and the partition ID spreads duplicate
    # rows. Unlike a random salt, both are deterministic when a failed task is retried.
    scalar_columns = [
        sql.quoted(column.name) for column in df.schema if _is_scalar_column(column)
    ]
    row_hash = f"xxhash64({', '.join(['spark_partition_id()', *scalar_columns])})"
    return null_safe_join(
        add_salt(df, f"int(coalesce(pmod({row_hash}, _pieces), 0))"),
        add_salt(lookup, "explode(sequence(0, coalesce(_pieces, 1) - 1))"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
