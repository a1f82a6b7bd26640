"""Arithmetic on UTC ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert a ``timestamp_ntz`` through
the session time zone, which shifts times in a daylight-saving gap. These helpers avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    expr,
    hour,
    lit,
    pmod,
    rpad,
    split_part,
    timestamp_add,
    unix_micros,
)

# Durations in microseconds, the unit of ``to_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_seconds(ts: Column | str) -> Column:
    """Convert a timestamp to Unix epoch seconds as an exact decimal."""
    return (_to_column(ts) - _epoch()).cast("decimal(18,6)")


def to_micros(ts: Column | str) -> Column:
    """Convert a timestamp to Unix epoch microseconds."""
    return (to_seconds(ts) * SECOND).cast("bigint")


def from_seconds(seconds: Column | str) -> Column:
    """Convert integer Unix epoch seconds to a timestamp."""
    return timestamp_add("SECOND", seconds, _epoch())


def from_micros(micros: Column | str) -> Column:
    """Convert Unix epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return from_micros(unix_micros(ts))


def utc_now() -> Column:
    """Return the query start time as a UTC ``timestamp_ntz``."""
    return to_utc_ntz(current_timestamp())


def to_calendar_date(ts: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(ts).cast("date")


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp_add("HOUR", hour(ts), to_calendar_date(ts).cast("timestamp_ntz"))


def floor_to_multiple(number: Column | str, step: int) -> Column:
    """Round the integer ``number`` down to a multiple of ``step``."""
    return _to_column(number) - pmod(number, lit(step))


def format_millis(ts: Column | str) -> Column:
    """Format a timestamp truncated to milliseconds, e.g. ``2025-03-09 02:05:00.000``."""
    text = _to_column(ts).cast("string")
    separator = lit(".")
    date_time, fraction = (split_part(text, separator, lit(index)) for index in (1, 2))
    return concat(date_time, separator, rpad(fraction, 3, "0"))
