"""Forecast auctions and fills one day ahead from historical daily seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    pmod,
    when,
)

from bidloom.functions.clock import DAY_MS, HOUR_MS, floor_to
from bidloom.outcomes import is_filled
from bidloom.plans.records import deduplicate_records

# Kernel weights by hour offset. Averaging adjacent hours smooths out short bursts on individual days.
SMOOTHING_WEIGHTS = {-1: 1, 0: 3, 1: 1}


def forecast_day(results: DataFrame, day_start_ms: int) -> DataFrame:
    """Return actual and forecast counts for the day's 24 hours. The forecast uses only auctions before that day."""
    hour = col("hour_ms")
    hourly_counts = (
        deduplicate_records(
            results,
            floor_to(col("ts_millis"), HOUR_MS).alias("hour_ms"),
            is_filled().alias("filled"),
        )
        .groupBy(hour)
        .agg(count("*").alias("auctions"), count_if("filled").alias("fills"))
    )
    is_past = hour < day_start_ms
    num_past_days = hourly_counts.agg(
        count_distinct(when(is_past, floor_to(hour, DAY_MS)))
    ).scalar()
    total_weight = greatest(num_past_days, lit(1)) * sum(SMOOTHING_WEIGHTS.values())
    hour_spine = results.sparkSession.range(
        day_start_ms, day_start_ms + DAY_MS, HOUR_MS, 1
    ).selectExpr("id AS hour_ms", "0L AS auctions", "0L AS fills")
    kernel = create_map(
        *(lit(number) for entry in SMOOTHING_WEIGHTS.items() for number in entry)
    )
    target_hour = pmod(hour + col("shift") * HOUR_MS, lit(DAY_MS)) + day_start_ms
    is_actual = (col("shift") == 0) & (hour == target_hour)
    weight = when(is_past, col("weight")).otherwise(0)
    count_columns = ("auctions", "fills")
    return (
        hourly_counts.unionByName(hour_spine)
        .select("*", explode(kernel).alias("shift", "weight"))
        .groupBy(target_hour.alias("target"))
        .agg(
            *(F.sum(when(is_actual, col(name))).alias(name) for name in count_columns),
            *(
                F.sum(col(name) * weight).alias(f"past_{name}")
                for name in count_columns
            ),
        )
        .select(
            col("target").alias("hour_ms"),
            *count_columns,
            *(
                (col(f"past_{name}") / total_weight).alias(f"forecast_{name}")
                for name in count_columns
            ),
        )
    )
