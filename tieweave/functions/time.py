"""Exact UTC date and time arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    try_subtract,
    unix_seconds,
    when,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Micro-batch trigger interval for live streams.
BATCH_SECONDS = 10

MIN_BIGINT = -(2**63)
MAX_BIGINT = 2**63 - 1

# Epoch day 0 (1970-01-01) is a Thursday, with Monday = 0.
_EPOCH_WEEKDAY = 3


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic to avoid the precision loss of casting to double."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def floor_to(value: Column, interval: int) -> Column:
    """Round down to a multiple of ``interval``, saturating on overflow so extreme timestamps cannot fail a stream."""
    return coalesce(try_subtract(value, pmod(value, lit(interval))), lit(MIN_BIGINT))


def elapsed(start_ms: Column, end_ms: Column) -> Column:
    """Return ``end_ms - start_ms``, saturating on overflow, or null if either input is null."""
    limit = when(end_ms > start_ms, MAX_BIGINT).when(end_ms < start_ms, MIN_BIGINT)
    return coalesce(try_subtract(end_ms, start_ms), limit)


def epoch_day(epoch_ms: Column) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor_div(epoch_ms, DAY_MS)


def week_start_day(day: Column) -> Column:
    """Round an epoch day down to the Monday of its week."""
    return day - pmod(day + _EPOCH_WEEKDAY, lit(7))


def as_date(day: Column) -> Column:
    """Convert an epoch day to a date."""
    return date_from_unix_date(day.cast("int"))


def arrival_batch(arrived_at: Column) -> Column:
    """Return the index of the trigger interval in which a message arrived, counted from the epoch."""
    return floor_div(unix_seconds(arrived_at), BATCH_SECONDS)
