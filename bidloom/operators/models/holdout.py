"""Split a log by date so that models are evaluated on held-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.clock import DAY_MS


def get_holdout_start_ms(log: DataFrame, days: int) -> int:
    """Return the start of the log's last ``days`` calendar days, in epoch milliseconds."""
    latest_ms = log.agg(F.max("ts_millis")).first()[0] or 0
    return (latest_ms // DAY_MS - days + 1) * DAY_MS
