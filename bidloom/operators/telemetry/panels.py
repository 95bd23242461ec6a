"""Time series for the operations dashboard, evaluated at a fixed step interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    transform,
    try_divide,
    when,
)

from bidloom.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    ceil_to,
    floor_to,
    multiples_between,
)
from bidloom.functions.numbers import parse_double
from bidloom.operators.telemetry.latency import QUANTILES
from bidloom.operators.telemetry.series import (
    HAS_READING,
    SERIES_KEYS,
    compute_counter_increases,
)
from bidloom.plans.running import with_running_aggregates

STEP_MS = 5_000
TRAILING_WINDOW_MS = MINUTE_MS
STALE_AFTER_MS = 5 * MINUTE_MS


def _compute_trailing_sums(
    increases: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Sum each value over the trailing minute at each step. Samples are pre-aggregated per step before exploding."""
    slot = col("slot")
    return (
        increases.groupBy(*keys, ceil_to(col("ts_millis"), STEP_MS).alias("slot"))
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumn(
            "step_ms",
            explode(multiples_between(slot, slot + (TRAILING_WINDOW_MS - 1), STEP_MS)),
        )
        .groupBy(*keys, "step_ms")
        .agg(*(F.sum(name).alias(name) for name in values))
    )


def _interpolate_bucket_quantile(quantile: float) -> Column:
    """Interpolate within the first bucket that reaches the quantile. ``buckets`` must be cumulative and ascending."""
    rank = col("calls") * quantile
    index = (
        array_position(
            transform("buckets", lambda bucket: bucket["calls"] >= rank), True
        ).cast("int")
        - 1
    )
    upper = get("buckets", index)
    lower = get("buckets", index - 1)
    lower_bound = coalesce(lower["bound"], lit(0.0))
    lower_count = coalesce(lower["calls"], lit(0.0))
    interpolated = lower_bound + (upper["bound"] - lower_bound) * try_divide(
        rank - lower_count, upper["calls"] - lower_count
    )
    return when(upper["bound"] == float("inf"), lower["bound"]).otherwise(interpolated)


def compute_latency_series(samples: DataFrame) -> DataFrame:
    """Compute latency quantiles in seconds per histogram and tag, across all servers."""
    bound = when(col("le") == "+Inf", float("inf")).otherwise(parse_double(col("le")))
    increases = compute_counter_increases(
        samples.filter(col("metric").endswith("_bucket"))
    ).withColumn("bound", bound)
    return (
        _compute_trailing_sums(
            increases.filter("bound IS NOT NULL"),
            ["metric", "tag", "bound"],
            calls=col("increase"),
        )
        .groupBy("metric", "tag", "step_ms")
        .agg(
            expr("max(if(bound = double('inf'), calls, NULL)) AS calls"),
            expr("sort_array(collect_list(struct(bound, calls))) AS buckets"),
        )
        .filter("calls > 0")
        .withColumns(
            {
                name: _interpolate_bucket_quantile(quantile)
                for name, quantile in QUANTILES.items()
            }
        )
        .drop("buckets")
    )


def compute_funnel_series(samples: DataFrame) -> DataFrame:
    """Compute the mean number of candidates remaining after each stage, per server."""
    metrics = {
        "observations": "candidates_surviving_count",
        "candidates": "candidates_surviving_sum",
    }
    increases = compute_counter_increases(
        samples.filter(col("metric").isin(*metrics.values()))
    ).withColumnRenamed("tag", "stage")
    values = {
        name: when(col("metric") == metric, col("increase"))
        for name, metric in metrics.items()
    }
    return (
        _compute_trailing_sums(increases, ["instance", "stage"], **values)
        .filter("observations > 0")
        .selectExpr(
            "instance",
            "stage",
            "step_ms",
            "observations",
            "candidates / observations AS avg_candidates",
        )
    )


def compute_heap_series(samples: DataFrame) -> DataFrame:
    """Compute heap usage per service, forward-filling each reading until its series' next sample or it goes stale."""
    heap_samples = samples.filter(
        "metric = 'memory_used_bytes' AND area = 'heap'"
    ).distinct()
    ts = col("ts_millis")
    with_next_ts = with_running_aggregates(
        heap_samples, SERIES_KEYS, [-ts], floor_to(-ts, HOUR_MS), next_ms=(F.min, ts)
    )
    steps = multiples_between(ts, least("next_ms", ts + STALE_AFTER_MS) - 1, STEP_MS)
    return (
        with_next_ts.filter(HAS_READING)
        .withColumn("step_ms", explode(steps))
        .groupBy("service", "step_ms")
        .agg(count("*").alias("series_count"), F.sum("reading").alias("heap_bytes"))
    )
