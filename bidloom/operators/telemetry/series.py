"""Time series built from scraped metric samples. Long series are processed in time blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from bidloom.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, floor_to
from bidloom.plans.running import with_running_aggregates, with_trailing_sum
from bidloom.plans.tasks import count_if_large, repartition_by_row_count

SERIES_KEYS = ("instance", "service", "metric", "tag", "area", "le")
HAS_READING = "reading IS NOT NULL AND NOT isnan(reading)"


def deduplicate_readings(samples: DataFrame, row_count: int | None = None) -> DataFrame:
    """Drop samples with a null or NaN reading and deduplicate the rest."""
    hour = floor_to(col("ts_millis"), HOUR_MS).alias("hour")
    valid_samples = samples.filter(HAS_READING).select(
        *SERIES_KEYS, "ts_millis", "reading", hour
    )
    # Samples take only a few bytes on disk, so one file split may contain more than fit in memory.
    return (
        repartition_by_row_count(valid_samples, row_count, *SERIES_KEYS, "hour")
        .distinct()
        .drop("hour")
    )


def _with_previous_reading(
    samples: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    ts = col("ts_millis")
    latest_sample_agg = (F.max, struct(ts, "reading"))
    lagged = with_running_aggregates(
        samples,
        keys,
        [ts],
        floor_to(ts, HOUR_MS),
        row_count,
        previous=latest_sample_agg,
    )
    return lagged.withColumn("previous", col("previous.reading"))


def compute_counter_increases(counter_samples: DataFrame) -> DataFrame:
    """Compute each counter's increase at every sample after its first. A decrease is treated as a reset to zero."""
    return _compute_counter_increases(counter_samples, count_if_large(counter_samples))


def _compute_counter_increases(
    counter_samples: DataFrame, row_count: int | None
) -> DataFrame:
    return (
        _with_previous_reading(
            deduplicate_readings(counter_samples, row_count), SERIES_KEYS, row_count
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            *SERIES_KEYS,
            "ts_millis",
            "reading < previous AS is_reset",
            "if(reading < previous, reading, reading - previous) AS increase",
        )
    )


def compute_counter_rates(samples: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Compute each counter's per-second rate over the trailing ``window_ms``, without extrapolation."""
    counters = samples.filter(col("metric").rlike(r"_(bucket|sum|count)\z"))
    row_count = count_if_large(counters)
    increases = _compute_counter_increases(counters, row_count)
    trailing_sums = with_trailing_sum(
        increases, SERIES_KEYS, "ts_millis", "increase", window_ms, "gained", row_count
    )
    return trailing_sums.withColumn(
        "rate_per_second", col("gained") / (window_ms / SECOND_MS)
    ).drop("gained")


def compute_snapshot_health(samples: DataFrame) -> DataFrame:
    """Report the size and age of each server's inventory snapshot. A decrease in age counts as a reload."""
    gauges = (
        samples.filter(
            f"metric IN ('snapshot_size', 'snapshot_age_seconds') AND {HAS_READING}"
        )
        .groupBy(
            "instance", expr("metric = 'snapshot_age_seconds' AS is_age"), "ts_millis"
        )
        .agg(F.max("reading").alias("reading"))
    )
    return (
        _with_previous_reading(gauges, ["instance", "is_age"])
        .groupBy("instance")
        .agg(
            F.max("ts_millis").alias("last_seen_ms"),
            expr(
                "max_by(reading, ts_millis) FILTER (WHERE NOT is_age) AS snapshot_size"
            ),
            expr("max_by(reading, ts_millis) FILTER (WHERE is_age) AS age_seconds"),
            expr("max(reading) FILTER (WHERE is_age) AS max_age_seconds"),
            expr("count_if(is_age AND reading < previous) AS reloads"),
        )
    )
