"""Jobs that replay the request log against time-varying user state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.batch import write_events
from bidloom.jobs.common import resolve_output_dir, read_inventory, read_slots
from bidloom.operators.auction.closed_loop import ClosedLoopAuction, count_wins
from bidloom.operators.auction.core import DEFAULT_SEED, Auction
from bidloom.operators.auction.events import to_impressions, to_results
from bidloom.operators.auction.point_in_time import (
    Timelines,
    look_up_state_as_of,
    with_state_as_of,
)
from bidloom.operators.state.counters import get_latest_counters
from bidloom.operators.state.history import build_trimmed_history
from bidloom.plans.concurrency import run_concurrently
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources.inputs import read_table
from bidloom.sources.outputs import publish
from bidloom.sources.scratch import materialize


def _replay(spark: SparkSession, data_dir: str, timelines: Timelines) -> DataFrame:
    inventory = read_inventory(spark, data_dir)
    slots = with_state_as_of(
        read_slots(spark, data_dir), timelines, inventory.campaigns
    )
    return to_results(Auction(inventory.offers(), spread=False).run(slots))


def enrichment_asof(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reconstruct point-in-time user state for each request from the impression log.

    Only impressions visible at request time are included, which prevents future data leakage.
    """
    _, campaigns, creatives = read_inventory(spark, data_dir)
    timelines = Timelines.rolling(read_table(spark, data_dir, "impressions"), policy)
    return look_up_state_as_of(
        read_slots(spark, data_dir), timelines, campaigns, creatives
    )


def auction_asof_replay(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Auction each logged request using the user's state as of the request time.

    State is derived only from the impression log; wins during the replay do not update it.
    """
    return _replay(
        spark,
        data_dir,
        Timelines.rolling(read_table(spark, data_dir, "impressions"), policy),
    )


def auction_sliding_replay(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Auction each logged request using sliding windows for frequency caps and competitive separation.

    Compare with ``auction_asof_replay`` to measure the cost of rolling counter expiry and of never expiring
    inactive users' histories.
    """
    return _replay(
        spark,
        data_dir,
        Timelines.sliding(read_table(spark, data_dir, "impressions"), policy),
    )


def closed_loop_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replay the request log from empty state, applying each win to the user's state for later requests.

    Use this to predict delivery under a different inventory or policy. Writes ``auction_results``,
    ``impressions`` and the final ``counters`` and ``win_history``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    auction = ClosedLoopAuction(
        materialize(read_inventory(spark, data_dir).offers(), "offers"), policy, seed
    )
    results = write_events(auction.run(read_slots(spark, data_dir)), output_path)
    wins = count_wins(to_impressions(results), policy)
    run_concurrently(
        spark,
        lambda: publish(get_latest_counters(wins, policy), f"{output_path}/counters"),
        lambda: publish(
            build_trimmed_history(wins, policy), f"{output_path}/win_history"
        ),
    )
    return to_results(results)
