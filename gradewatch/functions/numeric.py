"""Numeric expressions: missing and finite value checks, safe division, parsing and rounding."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from gradewatch.functions import sql

# An ASCII decimal literal with optional sign, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Floating-point sums are order-dependent, so computed values are rounded before comparison.
COMPARISON_DECIMALS = 9


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so this one comparison rules out both.
    return f"{sql.quoted(name)} IS NOT NULL AND abs(double({sql.quoted(name)})) < double('inf')"


def all_finite(names: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never returns null."""
    return F.expr(" AND ".join(map(_is_finite_sql, names)))


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(
        f"CASE WHEN {_is_finite_sql(name)} THEN double({sql.quoted(name)}) END"
    )


def non_finite_count(names: Iterable[str]) -> Column:
    """Count the columns that are null, NaN or infinite in each row."""
    return F.expr(" + ".join(f"if({_is_finite_sql(name)}, 0, 1)" for name in names))


def missing_count(fields: Iterable[StructField]) -> Column:
    """Count the columns that are null or NaN in each row."""

    def missing_indicator_sql(field: StructField) -> str:
        name = sql.quoted(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return (
            f"int({name} IS NULL OR isnan({name}))"
            if is_float
            else f"int({name} IS NULL)"
        )

    return F.expr(" + ".join(map(missing_indicator_sql, fields)))


def to_double_array(names: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles."""
    return F.expr(sql.array(f"double({sql.quoted(name)})" for name in names))


def is_whole(name: str) -> Column:
    """Check whether the value is a finite whole number. Returns null for null input."""
    return F.expr(f"{sql.quoted(name)} - rint({sql.quoted(name)}) = 0")


def parse_number_sql(text: str) -> str:
    """Build SQL that parses a decimal string as a double, or returns null if it is invalid.

    A plain cast would also accept values such as 'NaN' or '1d'.
    """
    return f"if({text} RLIKE {sql.string(NUMBER_PATTERN)}, double({text}), NULL)"


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Return ``numerator / denominator``, or ``default`` on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(float(default)))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_for_comparison(value: Column | str) -> Column:
    """Round a computed value so that summation order does not affect threshold comparisons."""
    return F.round(value, COMPARISON_DECIMALS)


def round_to_bits(name: str, bits: int) -> Column:
    """Round a finite double to ``bits`` significant bits, preserving order.

    Uses Veltkamp splitting. To avoid overflow in the product, values near the top of the double
    range are scaled down and back up by a power of two, which is exact.
    """
    factor = sql.double(2.0 ** (53 - bits) + 1)
    scale = sql.double(2.0**64)

    def round_sql(value: str) -> str:
        return f"({value} * {factor} - ({value} * {factor} - {value}))"

    value = sql.quoted(name)
    rescaled_sql = f"{round_sql(f'({value} / {scale})')} * {scale}"
    return F.expr(f"if(abs({value}) < 1e200D, {round_sql(value)}, {rescaled_sql})")
