"""UTC date arithmetic and timestamped ids, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from gradewatch.functions import sql

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(utc_date(timestamp), "week")


def next_midnight(day: Column | str) -> Column:
    """Return midnight UTC at the start of the following day."""
    return F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * DAY_SECONDS)


def utc_midnight(day: str) -> Column:
    """Return midnight UTC at the start of an ISO-formatted date."""
    return F.lit(datetime.combine(date.fromisoformat(day), time(), UTC))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def as_instant(field: StructField) -> Column:
    """Convert a date or time column to a timestamp, treating timezone-naive values as UTC."""
    name = sql.quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.col(name)
    since_epoch = f"CAST({name} AS TIMESTAMP_NTZ) - {_EPOCH}"
    return F.expr(f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(20, 6)))")


def timestamped_id(prefix: str, timestamp_col: str, suffix: Column) -> Column:
    """Build an id of the form ``prefix_YYYYMMDD_HHMMSS_suffix``, with the timestamp in UTC."""
    since_epoch = f"CAST(unix_seconds({sql.quoted(timestamp_col)}) AS INTERVAL SECOND)"
    formatted_time = F.expr(f"translate(string({_EPOCH} + {since_epoch}), ' -:', '_')")
    return F.concat_ws("_", F.lit(prefix), formatted_time, suffix)
