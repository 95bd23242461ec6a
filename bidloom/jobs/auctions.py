"""Jobs that run auctions against stored user state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidloom import batch
from bidloom.jobs.common import (
    resolve_output_dir,
    read_inventory,
    read_slots,
    read_state,
    read_slots_with_state,
    read_slots_without_state,
)
from bidloom.operators.auction.core import DEFAULT_SEED, Auction, seeded_tie_breaker
from bidloom.operators.auction.enrichment import look_up_state
from bidloom.operators.auction.events import to_results
from bidloom.operators.auction.rules import SECURE_MARKUP, STANDARD_STAGES, Stage
from bidloom.operators.auction.shortlist import find_winners
from bidloom.operators.inventory.uploads import (
    UploadBatch,
    records_to_inventory,
    inventory_to_records,
    require_unique_domains,
)
from bidloom.sources.inputs import read_table
from bidloom.sources.scratch import materialize


def auction_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    state_dir: str | None = None,
    stages: Sequence[Stage] = STANDARD_STAGES,
) -> DataFrame:
    """Auction every logged request against the inventory and the stored user state.

    Returns each request's outcome, winner and candidate count after each stage. Writes ``auction_results``,
    ``impressions`` and ``rejected_requests`` (requests with no imp). If ``state_dir`` is set, uses the state
    published there by ``state_store_export``.
    """
    requests = read_table(spark, data_dir, "bid_requests")
    inventory = read_inventory(spark, data_dir)
    state = read_state(spark, data_dir, state_dir)
    return to_results(
        batch.run_auctions(
            requests,
            inventory,
            state,
            resolve_output_dir(spark, output_dir),
            seed,
            stages,
        )
    )


def auction_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    state_dir: str | None = None,
    stages: Sequence[Stage] = STANDARD_STAGES,
) -> DataFrame:
    """Return an HTTP status for each request body and a JSON bid response for each valid one.

    Runs decoding and the auction in one job. Writes ``responses``, ``auction_results``, ``impressions``
    and ``rejected_bodies``.
    """
    bodies = read_table(spark, data_dir, "request_bodies")
    inventory = read_inventory(spark, data_dir)
    state = read_state(spark, data_dir, state_dir)
    return batch.serve_bid_requests(
        bodies, inventory, state, resolve_output_dir(spark, output_dir), seed, stages
    )


def auction_stateless(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Auction every logged request with empty user state.

    Frequency caps and competitive separation only remove candidates, so this is an upper bound on fills and prices.
    """
    auction = Auction(
        read_inventory(spark, data_dir).offers(), draw=seeded_tie_breaker(seed)
    )
    return to_results(auction.run(read_slots_without_state(spark, data_dir)))


def auction_custom_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auction logged requests with a fourth stage that excludes plain-HTTP creatives from secure slots.

    Also demonstrates how to add a stage to an ``Auction`` and how it appears in the funnel.
    """
    auction = Auction(
        read_inventory(spark, data_dir).offers(), (*STANDARD_STAGES, SECURE_MARKUP)
    )
    return auction.run(read_slots_with_state(spark, data_dir)).selectExpr(
        "record_id",
        "outcome",
        "nbr",
        "candidates_after_floor",
        "candidates_after_secure_markup AS candidates_after_custom",
        "winner_creative_id",
        "winner_price",
    )


def auction_large_inventory(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find each request's winner among existing creatives and those from valid uploads.

    Skips funnel counts, which allows a much cheaper search over thousands of candidates per request.
    """
    uploads = UploadBatch(
        read_table(spark, data_dir, "inventory_lines"),
        inventory_to_records(read_inventory(spark, data_dir)),
    )
    records = materialize(uploads.merged(), "inventory")
    require_unique_domains(records)
    return find_winners(
        read_slots(spark, data_dir),
        records_to_inventory(records).offers(),
        read_state(spark, data_dir),
        seed,
    )


def auction_candidate_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request and candidate creative, with the rule or higher bid that eliminated it.

    Auction results contain only candidate counts; use this trace to debug why a specific ad was not served.
    """
    trace = Auction(read_inventory(spark, data_dir).offers()).trace(
        read_slots_with_state(spark, data_dir)
    )
    return trace.select("record_id", "creative_id", "campaign_id", "bid_price", "fate")


def frequency_lookup(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Look up the stored counters and recent categories used in each request's auction.

    Both lists are empty if the lookup was unavailable or the user ID is empty.
    """
    _, campaigns, creatives = read_inventory(spark, data_dir)
    return look_up_state(
        read_slots(spark, data_dir),
        read_state(spark, data_dir, state_dir),
        campaigns,
        creatives,
    )
