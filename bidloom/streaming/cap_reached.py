"""Emit an event when a user reaches a campaign's frequency cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from bidloom.operators.inventory.snapshot import join_campaign_columns
from bidloom.operators.state.counters import (
    USER_CAMPAIGN_KEYS,
    assign_windows,
    compute_running_counters,
)
from bidloom.plans.concurrency import run_concurrently
from bidloom.plans.running import with_row_number
from bidloom.plans.skew import lookup_join
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources.outputs import AppendTable, SnapshotTable
from bidloom.sources.scratch import materialize
from bidloom.streaming.base import StreamJob

# For rank limits up to this threshold, Spark keeps only the top rows per key in each task before the shuffle.
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def _has_latest_timestamp(impressions: DataFrame) -> Column:
    return col("ts_millis") == impressions.agg(F.max("ts_millis")).scalar()


class CapReachedJob(StreamJob):
    """Appends to ``events`` the impression at which a running counter reaches its campaign's frequency cap.

    Impressions must arrive ordered by (ts_millis, record_id). ``runs`` stores the unexpired counters and the last
    impression each one counted. ``newest`` stores the impressions at the latest timestamp, so new impressions with
    that timestamp can be distinguished from duplicates and counted regardless of arrival order.
    """

    EVENTS = """
        record_id bigint, user_id string, campaign_id string, frequency_cap int, run_start_ms bigint, ts_millis bigint
    """
    RUNS = """
        user_id string, campaign_id string, window_end_ms bigint, counter bigint, run_start_ms bigint,
        last struct<ts_millis: bigint, record_id: bigint>
    """

    def __init__(
        self,
        campaigns: DataFrame,
        output_dir: str,
        policy: StatePolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(campaigns.sparkSession, output_dir)
        self.policy = policy
        self.events = AppendTable(self.spark, f"{output_dir}/cap_reached", self.EVENTS)
        self.runs = SnapshotTable(self.spark, f"{output_dir}/open_runs", self.RUNS)
        self.newest = SnapshotTable(
            self.spark, f"{output_dir}/newest", "record_id bigint, ts_millis bigint"
        )
        self._capped_campaigns = campaigns.filter("frequency_cap > 0")
        self._highest_cap = campaigns.agg(F.max("frequency_cap")).first()[0] or 0

    def plan(self, stream: DataFrame) -> DataFrame:
        return assign_windows(
            stream.select("record_id", *USER_CAMPAIGN_KEYS, "ts_millis"), self.policy
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        runs = self.runs.read(before=batch_id)
        latest_records = self.newest.read(before=batch_id)
        deduplicated = batch.distinct().join(latest_records, "record_id", "left_anti")
        is_new = expr(
            "last IS NULL OR struct(ts_millis, record_id) > last"
        ) | _has_latest_timestamp(latest_records)
        new_impressions = (
            lookup_join(
                deduplicated,
                runs.select(*USER_CAMPAIGN_KEYS, "last"),
                USER_CAMPAIGN_KEYS,
            )
            .filter(is_new)
            .drop("last")
        )
        timestamps = latest_records.unionByName(
            deduplicated.select(*latest_records.columns)
        )
        counters = materialize(self._continue(runs, new_impressions), "runs")
        run_concurrently(
            self.spark,
            lambda: self.events.write(
                self._reaching_cap(counters, new_impressions), batch_id
            ),
            lambda: self.runs.write(self._still_open(counters), batch_id),
            lambda: self.newest.write(
                timestamps.filter(_has_latest_timestamp(timestamps)), batch_id
            ),
        )

    def _still_open(self, counters: DataFrame) -> DataFrame:
        window_end = col("window_end_ms")
        latest_counters = counters.groupBy(*USER_CAMPAIGN_KEYS).agg(
            F.max(struct(*self.runs.columns[len(USER_CAMPAIGN_KEYS) :])).alias("latest")
        )
        is_active = (
            window_end
            >= counters.agg(F.max(window_end)).scalar() - self.policy.cap_window_ms
        )
        return latest_counters.select(*USER_CAMPAIGN_KEYS, "latest.*").filter(is_active)

    def _continue(self, runs: DataFrame, new_impressions: DataFrame) -> DataFrame:
        """Compute the running counter after each window, treating each stored run as a write to its last window."""
        increments = new_impressions.selectExpr(
            *USER_CAMPAIGN_KEYS,
            "window_end_ms",
            "1 AS counter",
            "ts_millis AS run_start_ms",
            "struct(ts_millis, record_id) AS last",
        )
        window_totals = (
            runs.withColumn("arrivals", lit(0))
            .unionByName(increments.withColumn("arrivals", lit(1)))
            .groupBy(*USER_CAMPAIGN_KEYS, "window_end_ms")
            .agg(
                F.sum("counter").alias("added"),
                F.sum("arrivals").alias("arrivals"),
                F.min("run_start_ms").alias("first_ms"),
                F.max("last").alias("last"),
            )
        )
        run_start = F.min("first_ms").over(
            Window.partitionBy(*USER_CAMPAIGN_KEYS, "run")
        )
        return compute_running_counters(window_totals, self.policy).withColumn(
            "run_start_ms", run_start
        )

    def _reaching_cap(
        self, counters: DataFrame, new_impressions: DataFrame
    ) -> DataFrame:
        window_keys = [*USER_CAMPAIGN_KEYS, "window_end_ms"]
        order_cols = ["ts_millis", "record_id"]
        cap_reached_windows = (
            join_campaign_columns(
                counters,
                self._capped_campaigns,
                "frequency_cap",
                how="inner",
                spread_by="user_id",
            )
            .withColumn("needed", expr("frequency_cap - (counter - arrivals)"))
            .filter("needed BETWEEN 1 AND arrivals")
        )
        if self._highest_cap > int(self.spark.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
            candidates = lookup_join(
                new_impressions, cap_reached_windows, window_keys, "inner"
            )
            return with_row_number(candidates, window_keys, order_cols, "place").filter(
                "place = needed"
            )
        # An impression ranked beyond the highest cap in its window cannot be the one that reaches a cap.
        row_number = F.row_number().over(
            Window.partitionBy(*window_keys).orderBy(*order_cols)
        )
        earliest = new_impressions.withColumn("place", row_number).filter(
            col("place") <= self._highest_cap
        )
        return earliest.join(cap_reached_windows, window_keys).filter("place = needed")
