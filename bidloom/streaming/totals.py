"""Streaming aggregations that maintain running totals in a table.

There is no event-time watermark: a row is aggregated by its event time however late it arrives. Each
micro-batch upserts the groups it changed and does not rewrite other date partitions.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr

from bidloom.functions.clock import (
    MINUTE_MS,
    floor_to,
    micros_to_millis,
    multiples_between,
    utc_date,
)
from bidloom.functions.money import revenue
from bidloom.operators.inventory.snapshot import join_campaign_columns
from bidloom.operators.telemetry.panels import STEP_MS, TRAILING_WINDOW_MS
from bidloom.outcomes import is_filled
from bidloom.sources.outputs import UpsertTable
from bidloom.streaming.base import StatefulJob


class RunningTotals(StatefulJob):
    """Upserts a streaming aggregation by ``keys`` into ``table``, which is partitioned by ``event_date``."""

    output_mode = "update"
    table_name: str
    schema: str
    keys: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, output_dir: str, redelivery_ms: int | None = None
    ) -> None:
        super().__init__(spark, output_dir, redelivery_ms)
        path = f"{output_dir}/{self.table_name}"
        self.table = UpsertTable(
            spark, path, f"event_date date, {self.schema}", "event_date", self.keys
        )

    @abstractmethod
    def event_date(self) -> Column:
        """Return a group's partition date, derived from its grouping keys."""

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch.withColumn("event_date", self.event_date()), batch_id)


class DailyDelivery(RunningTotals):
    """Aggregates impressions and spend per date and creative."""

    table_name = "daily_delivery"
    schema = """
        campaign_id string, creative_id string, advertiser_id string,
        impressions bigint, spend double, last_ts_millis bigint
    """
    keys = ("event_date", "campaign_id", "creative_id")

    def __init__(
        self, campaigns: DataFrame, output_dir: str, redelivery_ms: int | None = None
    ) -> None:
        super().__init__(campaigns.sparkSession, output_dir, redelivery_ms)
        self._campaigns = campaigns

    def event_date(self) -> Column:
        return col("event_date")

    def plan(self, stream: DataFrame) -> DataFrame:
        return (
            self._without_copies(stream.drop("user_id", "category"))
            .withColumn("event_date", utc_date(col("ts_millis")))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("impressions"),
                revenue("price").alias("spend"),
                F.max("ts_millis").alias("last_ts_millis"),
            )
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        super().commit(
            join_campaign_columns(
                batch, self._campaigns, "advertiser_id", spread_by="creative_id"
            ),
            batch_id,
        )


class TrailingFillRate(RunningTotals):
    """Aggregates auctions, fills and average price over a one-minute window that slides every five seconds."""

    table_name = "fill_rate"
    schema = "window_end_ms bigint, auctions bigint, fills bigint, fill_rate double, avg_price double"
    keys = ("window_end_ms",)

    def event_date(self) -> Column:
        return utc_date(col("window_end_ms"))

    def plan(self, stream: DataFrame) -> DataFrame:
        ts = col("ts_millis")
        results = stream.select(
            "record_id", "arrived_ms", ts, is_filled().alias("filled"), "winner_price"
        )
        return (
            self._without_copies(results)
            .withColumn(
                "window_end_ms",
                explode(multiples_between(ts + 1, ts + TRAILING_WINDOW_MS, STEP_MS)),
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("auctions"),
                count_if("filled").alias("fills"),
                expr("count_if(filled) / count(*) AS fill_rate"),
                expr("avg(if(filled, winner_price, NULL)) AS avg_price"),
            )
        )


class RequestsByOutcome(RunningTotals):
    """Aggregates requests and durations per minute and outcome. Spans lack an arrival time, so start time is used."""

    table_name = "requests_by_outcome"
    schema = "minute_ms bigint, outcome string, requests bigint, total_us bigint, max_us bigint"
    keys = ("minute_ms", "outcome")

    def event_date(self) -> Column:
        return utc_date(col("minute_ms"))

    def plan(self, stream: DataFrame) -> DataFrame:
        start_ms = micros_to_millis(col("start_us"))
        requests = stream.filter("span_name = 'request'").select(
            "trace_id",
            "span_id",
            "start_us",
            "duration_us",
            "outcome",
            start_ms.alias("arrived_ms"),
        )
        return (
            self._without_copies(requests, ["trace_id", "span_id"])
            .withColumn("minute_ms", floor_to(start_ms, MINUTE_MS))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("requests"),
                F.sum("duration_us").alias("total_us"),
                F.max("duration_us").alias("max_us"),
            )
        )
