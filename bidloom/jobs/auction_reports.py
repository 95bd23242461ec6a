"""Campaign and publisher reports computed by running auctions over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.common import (
    read_inventory,
    read_slots,
    read_state,
    read_slots_with_state,
    read_slots_without_state,
)
from bidloom.operators.auction import analysis
from bidloom.operators.auction.core import DEFAULT_SEED
from bidloom.operators.requests.slots import extract_first_slots
from bidloom.sources.inputs import read_table


def campaign_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each active campaign's auctions by outcome.

    Shows whether an underdelivering campaign needs a higher bid, a higher frequency cap or other publishers.
    """
    return analysis.loss_reasons(
        read_slots_with_state(spark, data_dir), read_inventory(spark, data_dir)
    )


def campaign_bid_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the auctions each active campaign would win at 0.5x to 2x its bid.

    Competing bids and user state are held constant, so each campaign's curve can be interpreted independently.
    """
    return analysis.bid_landscape(
        read_slots_with_state(spark, data_dir), read_inventory(spark, data_dir)
    )


def floor_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fills and revenue per banner size with all price floors scaled from 0x to 2x."""
    return analysis.floor_scenarios(
        read_slots_with_state(spark, data_dir), read_inventory(spark, data_dir).offers()
    )


def site_slot_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize auction results by site and slot for publishers.

    Reports fills, no-bid reasons, revenue and the mean winning margin, which indicates competition for the slot.
    """
    return analysis.slot_yield(
        read_slots_with_state(spark, data_dir), read_inventory(spark, data_dir).offers()
    )


def block_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates and top bids excluded by each blocked category and domain.

    A frequently listed entry with no matches is likely misspelled.
    """
    return analysis.block_list_hits(
        read_slots(spark, data_dir), read_inventory(spark, data_dir).offers()
    )


def fail_open_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly revenue with and without stored state for requests affected by lookup outages.

    The difference is revenue from ads that frequency caps or competitive separation should have blocked.
    """
    slots = extract_first_slots(
        read_table(spark, data_dir, "bid_requests").filter("NOT enrich_ok")
    )
    return analysis.outage_effect(
        slots, read_inventory(spark, data_dir), read_state(spark, data_dir)
    )


def tie_break_shares(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare each creative's actual and expected wins in ties for the top bid.

    A large deviation from ``expected_wins`` indicates a biased tie-breaker.
    """
    offers = read_inventory(spark, data_dir).offers()
    return analysis.tie_shares(read_slots_without_state(spark, data_dir), offers, seed)
