"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS


def floor_to(time_ms: Column, interval_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_ms``. Also correct for timestamps before 1970."""
    return F.try_subtract(time_ms, F.pmod(time_ms, F.lit(interval_ms)))


def time_bucket_index(time_ms: Column, interval_ms: int) -> Column:
    """Return the index of the ``interval_ms`` bucket that contains the timestamp, counting from the epoch."""
    return F.call_function("div", floor_to(time_ms, interval_ms), F.lit(interval_ms))


def utc_date(time_ms: Column) -> Column:
    """Return the UTC date of a timestamp, or null if it is outside the supported date range."""
    return F.date_from_unix_date(time_bucket_index(time_ms, DAY_MS).try_cast("int"))


def utc_week_start(time_ms: Column) -> Column:
    """Return the Monday of the UTC week that contains the timestamp."""
    date = utc_date(time_ms)
    return F.date_sub(date, F.weekday(date))


def elapsed_ms(start: Column, end: Column) -> Column:
    """Return the milliseconds between two ``timestamp_ntz`` values; negative if ``end`` precedes ``start``."""
    return ((end - start).cast("decimal(18,3)") * 1000).cast("bigint")


def to_timestamp_ntz(time_ms: Column) -> Column:
    """Convert milliseconds since 1970-01-01 00:00 to ``timestamp_ntz``."""
    return (
        F.lit("1970-01-01").cast("timestamp_ntz")
        + F.expr("interval 1 millisecond") * time_ms
    )
