"""Reconcile the auction result and impression streams to detect lost events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, sequence, struct

from bidloom.functions.clock import SECOND_MS, floor_to, utc_date
from bidloom.operators.state.counters import USER_CAMPAIGN_KEYS
from bidloom.outcomes import is_filled
from bidloom.plans.skew import lookup_join
from bidloom.sources.outputs import PartitionedTable, SnapshotTable
from bidloom.sources.scratch import materialize
from bidloom.streaming.base import StreamJob

_EVENT_KEYS = ("topic", *USER_CAMPAIGN_KEYS, "ts_millis")


def union_topic_events(results: DataFrame, impressions: DataFrame) -> DataFrame:
    """Union filled results and impressions into the input stream for ``LostEventsJob``."""
    fills = results.filter(is_filled()).withColumnRenamed(
        "winner_campaign_id", "campaign_id"
    )
    common_cols = ("record_id", *USER_CAMPAIGN_KEYS, "ts_millis")
    return fills.selectExpr("'auction_results' AS topic", *common_cols).unionByName(
        impressions.selectExpr("'impressions' AS topic", *common_cols)
    )


class LostEventsJob(StreamJob):
    """Tracks events that have no match yet in ``unmatched``. Events may arrive in any order.

    An impression matches a result for the same user and campaign at most ``max_delay_ms`` before it.
    A stream-stream join would drop events behind the watermark and produce every pair within a burst.
    Instead, each event is compared only with its nearest candidate in ``seen``. Events with the same key and
    millisecond have the same outcome and are checked once, so a task's sort is bounded by time span, not volume.
    """

    EVENTS = "topic string, record_id bigint, user_id string, campaign_id string, ts_millis bigint"

    def __init__(
        self, spark: SparkSession, output_dir: str, max_delay_ms: int = SECOND_MS
    ) -> None:
        super().__init__(spark, output_dir)
        self.max_delay_ms = max_delay_ms
        self.unmatched = SnapshotTable(
            spark, f"{output_dir}/unmatched_events", self.EVENTS
        )
        self.seen = PartitionedTable(
            spark,
            f"{output_dir}/seen_events",
            f"{self.EVENTS}, event_date date",
            "event_date",
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        ts = col("ts_millis")
        self.seen.write(
            batch.distinct().withColumn("event_date", utc_date(ts)), batch_id
        )
        new_events = self.seen.read_commits([batch_id]).drop("event_date")
        first_ms, last_ms = (
            ts_ms or 0 for ts_ms in new_events.agg(F.min(ts), F.max(ts)).first()
        )
        in_range = ts.between(first_ms - self.max_delay_ms, last_ms + self.max_delay_ms)
        dates = explode(
            sequence(utc_date(ts - self.max_delay_ms), utc_date(ts + self.max_delay_ms))
        )
        candidates = self.seen.read_sections(
            new_events.select(dates.alias("event_date")), before=batch_id
        ).filter(in_range)
        pending = self.unmatched.read(before=batch_id).unionByName(new_events)
        distances = self._with_distance(
            pending.select(*_EVENT_KEYS)
            .union(candidates.select(*_EVENT_KEYS))
            .distinct()
        )
        join_key = struct(*_EVENT_KEYS).alias("moment")
        unmatched_keys = materialize(
            distances.filter(
                f"distance IS NULL OR distance > {self.max_delay_ms}"
            ).select(join_key)
        )
        unmatched_events = lookup_join(
            pending.select("*", join_key), unmatched_keys, ["moment"], "left_semi"
        )
        self.unmatched.write(
            unmatched_events.select(*self.unmatched.columns).distinct(), batch_id
        )

    def _with_distance(self, events: DataFrame) -> DataFrame:
        """Add the time to the nearest candidate match, sorting per time bucket. Events near a boundary go in both."""
        ts = col("ts_millis")
        bucket_ms = 10 * max(self.max_delay_ms, 1)
        buckets = array_distinct(
            array(
                *(
                    floor_to(ts + sign * self.max_delay_ms, bucket_ms)
                    for sign in (-1, 1)
                )
            )
        )
        # On equal timestamps, the result sorts before the impression.
        window_clause = "IGNORE NULLS OVER (PARTITION BY block, user_id, campaign_id ORDER BY ts_millis, topic)"
        distance_expr = f"""
            if(topic = 'impressions',
               ts_millis - lag(if(topic = 'impressions', NULL, ts_millis)) {window_clause},
               lead(if(topic = 'impressions', ts_millis, NULL)) {window_clause} - ts_millis) AS distance
        """
        bucketed_events = events.withColumn("block", explode(buckets)).selectExpr(
            "*", distance_expr
        )
        return bucketed_events.filter(col("block") == floor_to(ts, bucket_ms))
