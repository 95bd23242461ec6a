"""Enrich slots with current user state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, expr, sort_array

from bidloom.operators.inventory.snapshot import join_campaign_columns
from bidloom.operators.requests.slots import slot_size
from bidloom.operators.state.user_state import UserState
from bidloom.plans.skew import lookup_join

RESTRICTION_COLUMNS = ("capped_campaigns", "recent_categories")


def with_empty_state(slots: DataFrame) -> DataFrame:
    return slots.withColumns(
        {name: array().cast("array<string>") for name in RESTRICTION_COLUMNS}
    )


def apply_fail_open(df: DataFrame, array_columns: Sequence[str]) -> DataFrame:
    """Set the given columns to empty arrays where the user has no state or the lookup was unavailable."""
    return df.withColumns(
        {
            name: expr(f"if(fail_open OR {name} IS NULL, array(), {name})")
            for name in array_columns
        }
    )


def filter_capped_counters(counters: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the counters that have reached their campaign's frequency cap."""
    caps = campaigns.selectExpr("id AS campaign_id", "frequency_cap")
    cap_reached = "counter >= frequency_cap"
    return lookup_join(
        counters,
        caps,
        ["campaign_id"],
        "left_semi",
        spread_by="user_id",
        condition=cap_reached,
    )


def with_state(slots: DataFrame, state: UserState, campaigns: DataFrame) -> DataFrame:
    """Add ``capped_campaigns`` and ``recent_categories`` with a single join on ``user_id``."""
    return with_restrictions(slots, restrictions(state, campaigns))


def restrictions(state: UserState, campaigns: DataFrame) -> DataFrame:
    """Return one row per user with capped campaigns or recent categories. Counters below their cap are ignored."""
    capped_campaigns = filter_capped_counters(state.counters, campaigns).select(
        "user_id", "campaign_id"
    )
    return (
        capped_campaigns.unionByName(
            state.history.select("user_id", "category"), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            collect_set("campaign_id").alias("capped_campaigns"),
            collect_set("category").alias("recent_categories"),
        )
    )


def with_restrictions(slots: DataFrame, user_restrictions: DataFrame) -> DataFrame:
    return apply_fail_open(
        lookup_join(slots, user_restrictions, ["user_id"]), RESTRICTION_COLUMNS
    )


def with_creative_sizes(
    counters: DataFrame, campaigns: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Filter counters to active campaigns with creatives, and add the creatives' ``sizes``."""
    active_creatives = join_campaign_columns(
        creatives, campaigns.filter("active"), how="left_semi", spread_by="id"
    )
    sizes = active_creatives.groupBy("campaign_id").agg(
        collect_set(slot_size()).alias("sizes")
    )
    return lookup_join(counters, sizes, ["campaign_id"], "inner", spread_by="user_id")


def look_up_state(
    slots: DataFrame, state: UserState, campaigns: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Return each slot's user state: the counters for its candidate campaigns and the recent categories.

    Results for all sizes are computed once per user, regardless of the user's request count.
    """
    entries_expr = "sort_array(collect_list(struct(campaign_id, counter, sizes)) FILTER (WHERE counter > 0)) AS entries"
    matching_entries = "filter(entries, entry -> array_contains(entry.sizes, wanted))"
    map_entry = f"struct(wanted, transform({matching_entries}, entry -> struct(entry.campaign_id, entry.counter)))"
    by_size_expr = f"map_from_entries(transform(array_distinct(flatten(entries.sizes)), wanted -> {map_entry})) AS by_size"
    state_by_user = (
        with_creative_sizes(state.counters, campaigns, creatives)
        .unionByName(
            state.history.select("user_id", "category"), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            expr(entries_expr),
            sort_array(collect_set("category")).alias("recent_categories"),
        )
        .selectExpr("user_id", by_size_expr, "recent_categories")
    )
    array_columns = ("freq_counts", "recent_categories")
    enriched = lookup_join(slots, state_by_user, ["user_id"]).withColumn(
        "freq_counts", col("by_size")[slot_size()]
    )
    return apply_fail_open(enriched, array_columns).select(
        "record_id", "user_id", "fail_open", *array_columns
    )
