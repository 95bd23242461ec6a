"""Final impression counts per window, for consumers that cannot handle updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_millis, unix_millis

from bidloom.operators.state.counters import USER_CAMPAIGN_KEYS, first_category
from bidloom.plans.records import deduplicate_within_partitions
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources.outputs import AppendTable
from bidloom.streaming.base import StatefulJob

WINDOWS_SCHEMA = "user_id string, campaign_id string, window_end_ms bigint, category string, impressions bigint"

# Spark's watermark starts at the Unix epoch and would drop older rows, so shift event times about 3,000 years forward.
_EVENT_TIME_OFFSET_MS = 10**14


class ClosedWindowCounts(StatefulJob):
    """Appends each window to ``windows`` once the watermark passes its end, which also evicts its state."""

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: StatePolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, output_dir)
        self.policy = policy
        self.windows = AppendTable(spark, f"{output_dir}/window_counts", WINDOWS_SCHEMA)

    def plan(self, stream: DataFrame) -> DataFrame:
        window = F.window("event_time", f"{self.policy.window_ms} milliseconds")
        offset_ms = (
            _EVENT_TIME_OFFSET_MS - _EVENT_TIME_OFFSET_MS % self.policy.window_ms
        )
        return (
            deduplicate_within_partitions(
                stream.drop("creative_id", "price"), ["record_id"]
            )
            .withColumn("event_time", timestamp_millis(col("ts_millis") + offset_ms))
            .withWatermark("event_time", f"{self.policy.disorder_ms} milliseconds")
            # Keep the window as the only watermarked column, otherwise rows in open windows would be treated as late.
            .select("record_id", "arrived_ms", *USER_CAMPAIGN_KEYS, "category", window)
            .dropDuplicates(["record_id", "window"])
            .groupBy(*USER_CAMPAIGN_KEYS, "window")
            .agg(first_category(), count("*").alias("impressions"))
            .withColumn("window_end_ms", unix_millis("window.end") - offset_ms)
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.write(batch, batch_id)
