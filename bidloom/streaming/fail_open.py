"""Monitor the fail-open rate of frequency lookups from scraped metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from bidloom.functions.clock import MINUTE_MS, floor_to, utc_date
from bidloom.operators.telemetry.series import (
    HAS_READING,
    SERIES_KEYS,
    compute_counter_increases,
)
from bidloom.plans.concurrency import run_concurrently
from bidloom.plans.skew import lookup_join
from bidloom.sources import schemas
from bidloom.sources.outputs import SnapshotTable, UpsertTable
from bidloom.streaming.base import StreamJob


class FailOpenRateJob(StreamJob):
    """Computes the per-minute share of lookups that timed out or failed. Scrapes must arrive in ``ts_millis`` order."""

    COUNTS = ("lookups", "timeouts", "errors")
    SCHEMA = "minute_ms bigint, lookups double, timeouts double, errors double, fail_open_rate double, event_date date"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.minutes = UpsertTable(
            spark,
            f"{output_dir}/fail_open_rate",
            self.SCHEMA,
            "event_date",
            ["minute_ms"],
        )
        self.last_readings = SnapshotTable(
            spark, f"{output_dir}/last_readings", schemas.METRIC_SAMPLES_SCHEMA
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            f"metric = 'lookup_duration_seconds_bucket' AND le = '+Inf' AND {HAS_READING}"
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.last_readings.read(before=batch_id)
        series_key = struct(*SERIES_KEYS).alias("series")
        high_water_marks = previous.select(
            series_key, col("ts_millis").alias("read_through")
        )
        joined = lookup_join(
            batch.select("*", series_key),
            high_water_marks,
            ["series"],
            spread_by="ts_millis",
        )
        samples = previous.unionByName(
            joined.filter("read_through IS NULL OR ts_millis > read_through").select(
                *previous.columns
            )
        )

        increases = compute_counter_increases(samples).select(
            floor_to(col("ts_millis"), MINUTE_MS).alias("minute_ms"),
            col("increase").alias("lookups"),
            expr("if(tag = 'timeout', increase, 0) AS timeouts"),
            expr("if(tag = 'error', increase, 0) AS errors"),
        )
        affected_dates = batch.select(utc_date(col("ts_millis")).alias("event_date"))
        totals = (
            increases.unionByName(
                self.minutes.read_sections(affected_dates, before=batch_id).select(
                    *increases.columns
                )
            )
            .groupBy("minute_ms", utc_date(col("minute_ms")).alias("event_date"))
            .agg(*(F.sum(name).alias(name) for name in self.COUNTS))
        )
        rates = totals.withColumn(
            "fail_open_rate", expr("try_divide(timeouts + errors, lookups)")
        )
        latest_sample_aggs = (
            F.max("ts_millis").alias("ts_millis"),
            max_by("reading", "ts_millis").alias("reading"),
        )
        run_concurrently(
            self.spark,
            lambda: self.minutes.write(rates, batch_id),
            lambda: self.last_readings.write(
                samples.groupBy(*SERIES_KEYS).agg(*latest_sample_aggs), batch_id
            ),
        )

    def summary(self) -> DataFrame:
        return self.minutes.read().filter("lookups > 0").drop("event_date")
