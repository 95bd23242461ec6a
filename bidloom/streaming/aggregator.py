"""Aggregate a stream of impressions into rolling counters and win histories.

Spark advances watermarks only between micro-batches, so the rows it drops depend on batch boundaries.
This job evaluates lateness per row in arrival order, making the result independent of batching.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

from bidloom.operators.frames import decode_impressions
from bidloom.operators.state.counters import (
    USER_CAMPAIGN_KEYS,
    apply_counter_update,
    build_counter_writes,
    aggregate_counter_update,
    compute_running_counters,
)
from bidloom.operators.state.history import MEMBER_KEYS, build_trimmed_history
from bidloom.operators.state.lateness import mark_late
from bidloom.operators.state.store import (
    filter_unexpired,
    keyed_state_to_entries,
    flatten_entries,
    build_keyed_state,
)
from bidloom.operators.state.user_state import UserState
from bidloom.plans.concurrency import run_concurrently
from bidloom.plans.sizing import estimate_input_bytes
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.settings import SMALL_INPUT_BYTES
from bidloom.sources.outputs import (
    GRACE_COMMITS,
    AppendTable,
    SnapshotTable,
    VersionedTable,
)
from bidloom.streaming.base import StreamJob

# ``settled`` is the counter over closed windows only, since open windows can still be corrected.
COUNTERS_SCHEMA = """
    user_id string, campaign_id string, counter bigint, expires_ms bigint,
    settled struct<counter: bigint, expires_ms: bigint>
"""
HISTORY_SCHEMA = "user_id string, campaign_id string, category string, score_ms bigint"
COUNTED_SCHEMA = """
    record_id bigint, user_id string, campaign_id string, category string, ts_millis bigint, window_end_ms bigint
"""

# Rewrite the state tables once their size is at most this multiple of the pending impressions' size.
_REWRITE_RATIO = 4

_MIN_TIMESTAMP_MS = -(1 << 62)


class AggregatorState(NamedTuple):
    """The user state and watermark after a micro-batch. Windows ending at or before the watermark are closed."""

    state: UserState
    closed_through_ms: int


class ImpressionAggregator(StreamJob):
    """Upserts ``counters`` and ``history`` from impressions or raw impression frames.

    Each micro-batch appends its accepted impressions to ``counted``, along with earlier ones whose window is still
    open, since only those can be corrected or redelivered. It reads no other state. Pending impressions are merged
    into the two state tables when their volume justifies a rewrite (always, for small tables) and when the job stops.
    The amortized cost of a batch therefore scales with its own size, not with the state size or the stream's age.
    ``progress`` is always up to date.

    With ``closed_only``, a window's impressions are applied to the state only after the window closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        policy: StatePolicy = DEFAULT_POLICY,
        checkpoint_dir: str | None = None,
        closed_only: bool = False,
    ) -> None:
        super().__init__(spark, output_dir, checkpoint_dir)
        self.policy = policy
        self.closed_only = closed_only
        self.counters = SnapshotTable(spark, f"{output_dir}/counters", COUNTERS_SCHEMA)
        self.history = SnapshotTable(spark, f"{output_dir}/win_history", HISTORY_SCHEMA)
        self.counted = AppendTable(
            spark, f"{output_dir}/counted_impressions", COUNTED_SCHEMA
        )
        self._newest: dict[int, int | None] = {}
        self._bytes_until_upsert: float = 0

    def start_from(self, state_entries: DataFrame) -> None:
        """Initialize the state from a key-value store dump, unless the job already has state."""
        initial_state = (
            flatten_entries(state_entries)
            .filter("reason IS NULL")
            .withColumn("counter", col("counter").cast("bigint"))
            .withColumns(
                {"settled": struct("counter", "expires_ms"), "score_ms": floor("score")}
            )
        )
        for table, kind in ((self.counters, "counter"), (self.history, "history")):
            if not table.commits():
                table.write(initial_state.filter(col("kind") == kind))

    def plan(self, stream: DataFrame) -> DataFrame:
        impressions = (
            decode_impressions(stream).filter("status = 'ok'")
            if "payload" in stream.columns
            else stream
        )
        return impressions.select("record_id", "arrived_ms", *MEMBER_KEYS, "ts_millis")

    def commit(self, batch: DataFrame, commit_number: int) -> None:
        if commit_number != self.counted.last_number():
            self._count(batch, commit_number)
        self._bytes_until_upsert -= _REWRITE_RATIO * estimate_input_bytes(
            self.counted.read_commits([commit_number])
        )
        if self._bytes_until_upsert <= 0:
            self.upsert()

    def drain(self, stream: DataFrame) -> None:
        super().drain(stream)
        self.upsert()

    def catch_up(self, streams: Iterable[DataFrame]) -> None:
        """Process a backlog, rewriting the state tables only at the end since they would be stale until then."""
        self._bytes_until_upsert = math.inf
        try:
            for stream in streams:
                super().drain(stream)
        finally:
            self._bytes_until_upsert = 0
        self.upsert()

    def upsert(self) -> None:
        """Merge all pending impressions into ``counters`` and ``history``."""
        commit_number = self.counted.last_number()
        last_merged_commit = min(
            self.counters.last_number(), self.history.last_number()
        )
        if last_merged_commit >= commit_number:
            return
        run_concurrently(
            self.spark,
            lambda: self.counters.write(
                self._counters_at(commit_number), commit_number
            ),
            lambda: self.history.write(self._history_at(commit_number), commit_number),
        )
        self.counted.release(
            self.counted.commits(before=last_merged_commit - GRACE_COMMITS)
        )
        stored_bytes = estimate_input_bytes(
            self.counters.read()
        ) + estimate_input_bytes(self.history.read())
        self._bytes_until_upsert = stored_bytes - SMALL_INPUT_BYTES.of(self.spark)

    def progress(self) -> AggregatorState:
        """Return the state after the latest micro-batch, including expired counters."""
        last_commit = max(self.counted.last_number(), 0)
        return AggregatorState(
            UserState(self._counters_at(last_commit), self._history_at(last_commit)),
            self._closed_through(last_commit),
        )

    def user_state(self, now_ms: int) -> UserState:
        """Return the user state an auction reads at ``now_ms``, excluding expired counters."""
        counters, history = self.progress().state
        return UserState(filter_unexpired(counters, now_ms), history)

    def state_entries(self, now_ms: int) -> DataFrame:
        """Return the user state at ``now_ms`` as key-value store entries."""
        return keyed_state_to_entries(build_keyed_state(*self.user_state(now_ms)))

    def summary(self) -> DataFrame:
        """Return every counter, including expired ones, and whether its campaign is still in the user's history."""
        last_window_end = col("expires_ms") - (
            self.policy.disorder_ms + self.policy.cap_window_ms
        )
        in_history = (
            last_window_end
            > F.max(last_window_end).over(Window.partitionBy("user_id"))
            - self.policy.history_ms
        )
        return self.progress().state.counters.select(
            *USER_CAMPAIGN_KEYS,
            "counter",
            last_window_end.alias("last_window_end_ms"),
            "expires_ms",
            in_history.alias("in_history"),
        )

    def _count(self, batch: DataFrame, commit_number: int) -> None:
        on_time_rows = mark_late(
            batch, self.policy, too_late=self.policy.allowance_ms
        ).filter("NOT too_late")
        candidates = self._latest_counted(commit_number - 1).unionByName(
            on_time_rows.select(*self.counted.columns)
        )
        accepted = candidates.filter(
            col("window_end_ms") > self._closed_through(commit_number - 1)
        )
        observation = Observation()
        self.counted.write(
            accepted.observe(observation, F.max("ts_millis").alias("newest")),
            commit_number,
        )
        self._newest = {commit_number: observation.get.get("newest")}

    def _latest_counted(self, commit_number: int) -> DataFrame:
        return self.counted.read_commits(
            list(self.counted.commits(before=commit_number + 1))[-1:]
        )

    def _closed_through(self, commit_number: int) -> int:
        """Return the watermark as of the given commit.

        The latest impression's window is always open, so every ``counted`` commit contains the max event time so far.
        """
        max_ts_by_commit = self._newest
        if commit_number in max_ts_by_commit or not self.counted.commits(
            before=commit_number + 1
        ):
            max_ts = max_ts_by_commit.get(commit_number)
        else:
            max_ts = (
                self._latest_counted(commit_number).agg(F.max("ts_millis")).first()[0]
            )
        return (
            _MIN_TIMESTAMP_MS if max_ts is None else max_ts - self.policy.allowance_ms
        )

    def _stored_and_waiting(
        self, table: VersionedTable, commit_number: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the table as of the given commit and its unmerged impressions (None if no commits are pending)."""
        last_merged_commit = max(table.commits(before=commit_number + 1), default=0)
        pending_commits = [
            n
            for n in self.counted.commits(before=commit_number + 1)
            if n > last_merged_commit
        ]
        pending_rows = (
            self.counted.read_commits(pending_commits) if pending_commits else None
        )
        if pending_commits and self.closed_only:
            pending_rows = pending_rows.filter(
                col("window_end_ms") <= self._closed_through(commit_number)
            )
        return table.read(before=last_merged_commit + 1), pending_rows

    def _counters_at(self, commit_number: int) -> DataFrame:
        stored_counters, pending_rows = self._stored_and_waiting(
            self.counters, commit_number
        )
        if pending_rows is None:
            return stored_counters
        is_closed = col("window_end_ms") <= self._closed_through(commit_number)
        updates = (
            compute_running_counters(build_counter_writes(pending_rows), self.policy)
            .groupBy(*USER_CAMPAIGN_KEYS)
            .agg(
                aggregate_counter_update(lit(True)).alias("all_writes"),
                aggregate_counter_update(is_closed).alias("closed_writes"),
            )
        )
        return (
            updates.join(
                stored_counters.select(*USER_CAMPAIGN_KEYS, "settled"),
                list(USER_CAMPAIGN_KEYS),
                "full",
            )
            .select(
                *USER_CAMPAIGN_KEYS,
                apply_counter_update(
                    col("settled"), col("all_writes"), self.policy
                ).alias("current"),
                apply_counter_update(
                    col("settled"), col("closed_writes"), self.policy
                ).alias("settled"),
            )
            .select(*USER_CAMPAIGN_KEYS, "current.*", "settled")
        )

    def _history_at(self, commit_number: int) -> DataFrame:
        stored_history, pending_rows = self._stored_and_waiting(
            self.history, commit_number
        )
        if pending_rows is None:
            return stored_history
        return build_trimmed_history(pending_rows, self.policy, stored_history)
