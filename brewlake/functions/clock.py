"""Date and time arithmetic on timezone-naive timestamps.

``unix_timestamp``, ``timestampdiff`` and ``date_format`` use the session time zone, where a daylight
saving transition would shift a machine's wall-clock time. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    floor,
    format_string,
    hour,
    make_date,
    make_timestamp_ntz,
    minute,
    second,
    trunc,
    try_add,
    try_multiply,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_HOUR


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Add ``seconds`` to a timestamp, returning null on overflow."""
    return try_add(
        _to_column(timestamp), try_multiply(expr("INTERVAL 1 SECOND"), seconds)
    )


def interval_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index since the epoch of the ``seconds``-long interval containing a timestamp."""
    return floor(
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp) / seconds
    )


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(date_of(timestamp), "month")


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(date_of(timestamp)) >= 5


def date_key(timestamp: Column | str) -> Column:
    """Convert a timestamp to an integer date key (YYYYMMDD)."""
    date = date_of(timestamp)
    return F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)


def date_from_key(key: Column | str) -> Column:
    """Convert an integer date key (YYYYMMDD) to a date."""
    key = _to_column(key)
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def time_key(timestamp: Column | str) -> Column:
    """Convert a timestamp to an integer time key (hhmm)."""
    return hour(timestamp) * 100 + minute(timestamp)


def floor_time_key(key: Column | str, minutes: int) -> Column:
    """Round a time key down to a multiple of ``minutes``, which must divide 60."""
    key = _to_column(key)
    return key - key % 100 % minutes


def format_time_key(key: Column | str) -> Column:
    """Format a time key as ``hh:mm:00``."""
    key = _to_column(key)
    return format_string("%02d:%02d:00", (key / 100).cast("int"), key % 100)


def swap_day_and_month(timestamp: Column | str) -> Column:
    """Swap the day and month of a timestamp, returning null if the result is invalid."""
    timestamp = _to_column(timestamp)
    year = F.year(timestamp)
    month = F.month(timestamp)
    day = dayofmonth(timestamp)
    time_of_day = hour(timestamp), minute(timestamp), second(timestamp)
    return when(day <= 12, make_timestamp_ntz(year, day, month, *time_of_day))
