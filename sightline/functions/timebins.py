"""Event-time helpers for epoch-millisecond columns.

All of them are independent of the session time zone: hours and days are UTC
bins computed on the integer, then turned into an instant or a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` bin holding ``ms`` (floor division, also for negative values)."""
    return ms - F.pmod(ms, F.lit(width_ms).cast("bigint"))


def utc_hour_start(ms: Column) -> Column:
    """Instant starting the UTC hour that holds ``ms``."""
    return F.timestamp_millis(floor_ms(ms, HOUR_MS))


def utc_day(ms: Column) -> Column:
    """UTC calendar date holding ``ms``."""
    return F.date_from_unix_date((floor_ms(ms, DAY_MS) / F.lit(DAY_MS)).cast("int"))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column, finer digits dropped."""
    return F.unix_millis(ts)
