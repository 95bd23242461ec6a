"""Entry points that run the streaming jobs over stored tables until all input is processed.

Order-independent jobs stream the table's files directly. Order-dependent jobs replay the table in
sequential micro-batches. To run a job continuously, see ``bidloom.streaming``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.common import resolve_output_dir, read_inventory, read_state
from bidloom.operators.auction.core import DEFAULT_SEED
from bidloom.operators.auction.events import to_results
from bidloom.operators.auction.rules import SECURE_MARKUP, STANDARD_STAGES, Stage
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources.inputs import read_table, stream_table
from bidloom.sources.snapshots import SnapshotCatalog
from bidloom.streaming.aggregator import ImpressionAggregator
from bidloom.streaming.auctions import ClosedLoopAuctions, FixedStateAuctions
from bidloom.streaming.bid_path import BidPipeline
from bidloom.streaming.cap_reached import CapReachedJob
from bidloom.streaming.fail_open import FailOpenRateJob
from bidloom.streaming.feedback_loop import FeedbackLoop
from bidloom.streaming.lost_events import LostEventsJob, union_topic_events
from bidloom.streaming.replay import iter_replay_batches, replay
from bidloom.streaming.totals import DailyDelivery, RequestsByOutcome, TrailingFillRate
from bidloom.streaming.windows import ClosedWindowCounts


def stream_auction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    state_dir: str | None = None,
    stages: Sequence[Stage] = STANDARD_STAGES,
) -> DataFrame:
    """Run auctions on the request stream, using the inventory and state as of the job's first start.

    Appends to ``auction_results`` and ``impressions``, which are sharded and sorted by user, and to
    ``rejected_requests``.
    """
    inventory = read_inventory(spark, data_dir)
    state = read_state(spark, data_dir, state_dir)
    job = FixedStateAuctions(
        inventory, state, resolve_output_dir(spark, output_dir), seed, stages
    )
    job.drain(stream_table(spark, data_dir, "bid_requests"))
    return to_results(job.results.read())


def stream_bid_path(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    state_dir: str | None = None,
    snapshot_dir: str | None = None,
    checkpoint_dir: str | None = None,
    stages: Sequence[Stage] = (*STANDARD_STAGES, SECURE_MARKUP),
) -> DataFrame:
    """Generate responses for streamed request bodies, and emit each auction's events as keyed binary frames.

    Serves from the snapshots in ``snapshot_dir``; if none exists, the stored inventory is published as the initial
    snapshot. Appends to ``responses``, ``frames``, ``auction_results`` and ``rejected_bodies``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    catalog = SnapshotCatalog(spark, snapshot_dir or f"{output_root}/snapshots")
    if not catalog.versions.commits():
        catalog.publish(read_inventory(spark, data_dir).snapshot())
    job = BidPipeline(
        catalog,
        partial(read_state, spark, data_dir, state_dir),
        output_root,
        stages,
        seed,
        checkpoint_dir,
    )
    job.drain(stream_table(spark, data_dir, "request_bodies"))
    return job.summary()


def stream_closed_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
    batches: int = 2,
) -> DataFrame:
    """Run auctions on the request stream, with state derived from the stream's own wins.

    Returns the impressions, which match ``closed_loop_replay`` regardless of batch boundaries.
    """
    job = ClosedLoopAuctions(
        read_inventory(spark, data_dir), resolve_output_dir(spark, output_dir), policy
    )
    replay(job, read_table(spark, data_dir, "bid_requests"), "ts_millis", batches)
    return job.impressions.read().drop("arrived_ms", "shard")


def live_feedback_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
    batches: int = 2,
) -> DataFrame:
    """Run the auction and the aggregator as two streams that share tables, and return the auction results.

    State is initialized from the stored entries. A win affects the user's requests as soon as it becomes
    visible, so the result is independent of the number of batches.
    """
    entries = read_table(spark, data_dir, "state_entries")
    loop = FeedbackLoop(
        read_inventory(spark, data_dir),
        entries,
        resolve_output_dir(spark, output_dir),
        policy,
    )
    loop.run_in_step(
        iter_replay_batches(
            loop, read_table(spark, data_dir, "bid_requests"), "ts_millis", batches
        )
    )
    return to_results(loop.results.read())


def impression_aggregator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
    batches: int = 2,
    checkpoint_dir: str | None = None,
    from_frames: bool = False,
) -> DataFrame:
    """Update ``counters`` and ``win_history`` from the impression stream, and return the counters.

    Auctions read these tables to enforce frequency caps and category separation. Impressions that arrive after
    their window has closed are dropped. With ``from_frames``, impressions are decoded from the raw topic.
    """
    job = ImpressionAggregator(
        spark, resolve_output_dir(spark, output_dir), policy, checkpoint_dir
    )
    impression_log = read_table(
        spark, data_dir, "impression_frames" if from_frames else "impressions"
    )
    replay(job, impression_log, "arrived_ms", batches)
    return job.summary()


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
    batches: int = 2,
) -> DataFrame:
    """Append each ten-second count to ``window_counts`` as soon as its window closes.

    Rows are never updated, so downstream consumers can safely sum them.
    """
    job = ClosedWindowCounts(spark, resolve_output_dir(spark, output_dir), policy)
    replay(job, read_table(spark, data_dir, "impressions"), "arrived_ms", batches)
    return job.windows.read()


def stream_cap_reached(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
    batches: int = 2,
) -> DataFrame:
    """Append an impression to ``cap_reached`` when it brings a user to a campaign's frequency cap."""
    job = CapReachedJob(
        read_table(spark, data_dir, "campaigns"),
        resolve_output_dir(spark, output_dir),
        policy,
    )
    replay(job, read_table(spark, data_dir, "impressions"), "ts_millis", batches)
    return job.events.read()


def stream_fail_open_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Track the per-minute lookup failure rate from the scraped counters.

    Each failed lookup means that an auction ran without frequency caps or category separation.
    """
    job = FailOpenRateJob(spark, resolve_output_dir(spark, output_dir))
    replay(
        job,
        job.plan(read_table(spark, data_dir, "metric_samples")),
        "ts_millis",
        batches,
    )
    return job.summary()


def stream_lost_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track fills with no matching impression and impressions with no matching fill.

    The two events are sent separately and without acknowledgement, so either can be lost.
    """
    job = LostEventsJob(spark, resolve_output_dir(spark, output_dir))
    job.drain(
        union_topic_events(
            *(
                stream_table(spark, data_dir, name)
                for name in ("auction_results", "impressions")
            )
        )
    )
    return job.unmatched.read()


def stream_daily_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``daily_delivery``, the impressions and spend of each creative per day.

    Late impressions are attributed to the day they were served.
    """
    job = DailyDelivery(
        read_table(spark, data_dir, "campaigns"), resolve_output_dir(spark, output_dir)
    )
    job.drain(stream_table(spark, data_dir, "impressions"))
    return job.table.read()


def stream_fill_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``fill_rate`` over a trailing one-minute window that slides every five seconds."""
    job = TrailingFillRate(spark, resolve_output_dir(spark, output_dir))
    job.drain(stream_table(spark, data_dir, "auction_results"))
    return job.table.read().drop("event_date")


def stream_requests_by_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``requests_by_outcome``, the number and duration of traced requests per minute."""
    job = RequestsByOutcome(spark, resolve_output_dir(spark, output_dir))
    job.drain(stream_table(spark, data_dir, "trace_spans"))
    return job.table.read().drop("event_date")
