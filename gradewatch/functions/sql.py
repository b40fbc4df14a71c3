"""Helpers for SQL identifiers, literals and single evaluation of expensive expressions.

Per-feature expressions are built as SQL strings because each Column operation is a JVM call, and a
thousand such calls take longer than a small job.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a number as a SQL double that round-trips exactly."""
    return f"double('{float(value)!r}')"


def string(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(items: Iterable[str]) -> str:
    """Combine SQL expressions into a SQL array."""
    return f"array({', '.join(items)})"


def string_array(values: Iterable[str]) -> Column:
    """Build a literal string array column."""
    return F.expr(array(map(string, values)))


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse each line many times. Wrapping the value in a generator blocks this predicate pushdown.
    """
    computed = df.select("*", value.alias("_computed"))
    return computed.selectExpr(
        "* EXCEPT (_computed)", f"explode(array(_computed)) AS {quoted(name)}"
    )
