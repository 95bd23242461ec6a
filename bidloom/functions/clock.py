"""Date and time arithmetic on epoch timestamps, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(timestamp: Column, interval: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``, including for pre-epoch values."""
    return timestamp - pmod(timestamp, lit(interval))


def ceil_to(timestamp: Column, interval: int) -> Column:
    """Round ``timestamp`` up to a multiple of ``interval``."""
    return timestamp + pmod(-timestamp, lit(interval))


def period_number(timestamp: Column, interval: int) -> Column:
    """Return the index of the period containing ``timestamp``; period 0 starts at the epoch."""
    return call_function("div", floor_to(timestamp, interval), lit(interval))


def micros_to_millis(micros: Column) -> Column:
    return period_number(micros, 1_000)


def utc_date(millis: Column) -> Column:
    return date_from_unix_date(period_number(millis, DAY_MS).cast("int"))


def multiples_between(start: Column, end: Column, step: int) -> Column:
    """Return the multiples of ``step`` from ``start`` to ``end`` inclusive, or null if there are none."""
    first_multiple = ceil_to(start, step)
    return when(
        first_multiple <= end, sequence(first_multiple, end, lit(step).cast("bigint"))
    )
