"""Batch entry points that accept DataFrames from any source and write tables to an output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from bidloom.functions.store_keys import counter_key
from bidloom.operators.auction.core import DEFAULT_SEED, Auction, seeded_tie_breaker
from bidloom.operators.auction.enrichment import with_state
from bidloom.operators.auction.events import (
    STORED_RESULTS_SCHEMA,
    to_impressions,
    with_responses,
)
from bidloom.operators.auction.rules import STANDARD_STAGES, Stage
from bidloom.operators.inventory.snapshot import Inventory
from bidloom.operators.requests.decoding import decode_bodies
from bidloom.operators.requests.slots import (
    extract_first_slots,
    get_requests_without_slot,
)
from bidloom.operators.state.counters import assign_windows, merge_counters
from bidloom.operators.state.history import merge_history
from bidloom.operators.state.store import (
    filter_unexpired,
    build_entries,
    extract_counters,
    extract_history_members,
)
from bidloom.operators.state.user_state import UserState
from bidloom.plans.concurrency import run_concurrently
from bidloom.plans.records import deduplicate_records
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources import schemas
from bidloom.sources.outputs import AppendTable, SnapshotTable, publish
from bidloom.sources.scratch import materialize

COUNTERS_SCHEMA = "store_key string, counter bigint, expires_ms bigint, action string"
APPLIED_IMPRESSIONS_SCHEMA = "record_id bigint, store_key string, window_end_ms bigint"
WIN_HISTORY_SCHEMA = "user_id string, member string, score double, history_size bigint"


def write_events(decisions: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``auction_results`` and ``impressions``, and return the stored results."""
    results_table = SnapshotTable(
        decisions.sparkSession, f"{output_dir}/auction_results", STORED_RESULTS_SCHEMA
    )
    stored_results = results_table.read_commits([results_table.write(decisions)])
    publish(to_impressions(stored_results), f"{output_dir}/impressions")
    return stored_results


def run_auctions(
    bid_requests: DataFrame,
    inventory: Inventory,
    state: UserState,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    stages: Sequence[Stage] = STANDARD_STAGES,
) -> DataFrame:
    """Auction decoded requests, write the events and ``rejected_requests``, and return the stored results."""
    auction = Auction(inventory.offers(), stages, seeded_tie_breaker(seed))
    slots = with_state(extract_first_slots(bid_requests), state, inventory.campaigns)
    results, _ = run_concurrently(
        bid_requests.sparkSession,
        lambda: write_events(auction.run_for_events(slots), output_dir),
        lambda: publish(
            get_requests_without_slot(bid_requests), f"{output_dir}/rejected_requests"
        ),
    )
    return results


def serve_bid_requests(
    bodies: DataFrame,
    inventory: Inventory,
    state: UserState,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    stages: Sequence[Stage] = STANDARD_STAGES,
) -> DataFrame:
    """Decode and auction request bodies, then write the events, ``rejected_bodies`` and ``responses`` (JSON Lines)."""
    spark = bodies.sparkSession
    offers, decoded = run_concurrently(
        spark,
        lambda: materialize(inventory.offers(), "offers"),
        lambda: materialize(decode_bodies(bodies), "decoded"),
    )
    slots = with_state(extract_first_slots(decoded), state, inventory.campaigns)
    invalid_bodies = decoded.filter("status <> 'ok'").select(*bodies.columns, "status")
    results, error_responses = run_concurrently(
        spark,
        lambda: write_events(
            Auction(offers, stages, seeded_tie_breaker(seed)).run_for_events(slots),
            output_dir,
        ),
        lambda: publish(invalid_bodies, f"{output_dir}/rejected_bodies").selectExpr(
            "record_id", "400 AS http_status"
        ),
    )
    bid_responses = with_responses(results, offers).selectExpr(
        "record_id", "200 AS http_status", "nbr", "winner_price AS price", "response"
    )
    publish(
        bid_responses.select("response"), f"{output_dir}/responses", file_format="text"
    )
    return bid_responses.unionByName(error_responses, allowMissingColumns=True)


def update_counters(
    state_entries: DataFrame,
    impressions: DataFrame,
    output_dir: str,
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge impressions into the ``counters`` table, initializing it from ``state_entries`` on the first run.

    New impressions are first appended to ``applied_impressions``. Commit n of ``counters`` includes
    that table's commits up to n, so each impression is counted exactly once even after a failure or rerun.
    """
    spark = impressions.sparkSession
    counters_table = SnapshotTable(spark, f"{output_dir}/counters", COUNTERS_SCHEMA)
    applied_table = AppendTable(
        spark, f"{output_dir}/applied_impressions", APPLIED_IMPRESSIONS_SCHEMA
    )
    key = counter_key("user_id", "campaign_id").alias("store_key")
    target_commit = applied_table.insert_absent(
        deduplicate_records(assign_windows(impressions, policy), key, "window_end_ms"),
        "record_id",
    )

    last_commit = counters_table.last_number()
    existing_counters = (
        counters_table.read()
        if last_commit >= 0
        else extract_counters(state_entries).withColumn("action", lit("kept"))
    )
    pending_impressions = applied_table.read_commits(
        range(last_commit + 1, target_commit + 1)
    )
    increments = pending_impressions.groupBy("store_key", "window_end_ms").agg(
        count("*").alias("added")
    )
    counters_table.write(
        merge_counters(existing_counters, increments, ["store_key"], policy),
        target_commit,
    )
    return counters_table.read()


def update_history(
    state_entries: DataFrame,
    impressions: DataFrame,
    output_dir: str,
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge impressions into ``win_history`` and trim it, initializing it from ``state_entries`` on the first run."""
    history_table = SnapshotTable(
        impressions.sparkSession, f"{output_dir}/win_history", WIN_HISTORY_SCHEMA
    )
    existing_history = (
        history_table.read()
        if history_table.commits()
        else extract_history_members(state_entries)
    )
    history_table.write(
        merge_history(existing_history, assign_windows(impressions, policy), policy)
    )
    return history_table.read()


def read_merged_entries(spark: SparkSession, merge_dir: str, now_ms: int) -> DataFrame:
    """Read the output of ``update_counters`` and ``update_history`` as store entries unexpired at ``now_ms``."""
    counters = SnapshotTable(spark, f"{merge_dir}/counters", COUNTERS_SCHEMA).read()
    history = SnapshotTable(
        spark, f"{merge_dir}/win_history", WIN_HISTORY_SCHEMA
    ).read()
    return filter_unexpired(build_entries(counters, history), now_ms)


def get_state_table(spark: SparkSession, state_dir: str) -> SnapshotTable:
    """Return the table used to publish state for auctions, with counters and histories in a single commit."""
    return SnapshotTable(
        spark, f"{state_dir}/state_entries", schemas.STATE_ENTRIES_SCHEMA
    )
