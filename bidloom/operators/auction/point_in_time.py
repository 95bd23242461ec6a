"""Enrich slots with user state as of the request time.

State is represented as timelines of validity intervals. It is looked up once per user and moment (see
``StatePolicy.moment``), so even for the most active user, lookup cost is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, expr

from bidloom.operators.auction import enrichment
from bidloom.operators.requests.slots import slot_size
from bidloom.operators.state.counters import (
    USER_CAMPAIGN_KEYS,
    build_counter_writes,
    assign_windows,
    build_rolling_timeline,
    build_sliding_timeline,
)
from bidloom.operators.state.history import (
    build_category_timeline,
    build_sliding_category_timeline,
)
from bidloom.plans.intervals import aggregate_valid_at
from bidloom.plans.sizing import repartition_before_join
from bidloom.plans.skew import lookup_join
from bidloom.policy import DEFAULT_POLICY, StatePolicy

_INTERVAL_COLUMNS = ("user_id", "valid_from_ms", "valid_to_ms")


class Timelines(NamedTuple):
    """Validity intervals per user: ``counters`` with campaign_id and counter, ``history`` with recent_categories."""

    counters: DataFrame
    history: DataFrame
    policy: StatePolicy = DEFAULT_POLICY

    @classmethod
    def rolling(
        cls, impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
    ) -> Timelines:
        """Build timelines that match the state store: a write refreshes its counter's TTL and trims the user's history."""
        wins = assign_windows(impressions, policy)
        return cls(
            build_rolling_timeline(build_counter_writes(wins), policy),
            build_category_timeline(wins, policy),
            policy,
        )

    @classmethod
    def sliding(
        cls, impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
    ) -> Timelines:
        """Build timelines where each impression expires independently, so an idle user eventually has no state."""
        wins = assign_windows(impressions, policy)
        counters = build_sliding_timeline(
            build_counter_writes(wins), USER_CAMPAIGN_KEYS, policy.cap_window_ms, policy
        )
        return cls(counters, build_sliding_category_timeline(wins, policy), policy)


def _join_timelines_as_of(
    slots: DataFrame,
    lookup_keys: Sequence[str],
    timelines: Timelines,
    counter_agg: Column,
    where: str = "true",
    spread: bool = False,
) -> DataFrame:
    """Join each slot to the timeline state for its ``lookup_keys`` as of its moment."""
    slots_with_moment = slots.withColumn(
        "moment", timelines.policy.moment(col("ts_millis"))
    )
    lookups = slots_with_moment.select(*lookup_keys, "moment").distinct()
    history = timelines.history.select(*_INTERVAL_COLUMNS, "recent_categories")
    intervals = timelines.counters.unionByName(history, allowMissingColumns=True)
    category_agg = expr(
        "sort_array(flatten(collect_list(recent_categories))) AS recent_categories"
    )
    state_as_of = aggregate_valid_at(
        lookups,
        intervals,
        ["user_id"],
        "moment",
        counter_agg,
        category_agg,
        where=where,
    )
    if spread:
        slots_with_moment = repartition_before_join(
            slots_with_moment, state_as_of, "record_id"
        )
    return lookup_join(slots_with_moment, state_as_of, lookups.columns).drop("moment")


def with_state_as_of(
    slots: DataFrame, timelines: Timelines, campaigns: DataFrame
) -> DataFrame:
    """Add ``capped_campaigns`` and ``recent_categories`` as of each slot's ``ts_millis``.

    The result is already partitioned across cores, so an auction need not reshuffle the slots with these arrays.
    """
    capped_counters = enrichment.filter_capped_counters(
        timelines.counters, campaigns
    ).select(*_INTERVAL_COLUMNS, "campaign_id")
    counter_agg = collect_list("campaign_id").alias("capped_campaigns")
    enriched = _join_timelines_as_of(
        slots,
        ["user_id"],
        timelines._replace(counters=capped_counters),
        counter_agg,
        spread=True,
    )
    return enrichment.apply_fail_open(enriched, enrichment.RESTRICTION_COLUMNS)


def look_up_state_as_of(
    slots: DataFrame, timelines: Timelines, campaigns: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Return each slot's user state as of its request time, assuming the lookup never fails."""
    counters = timelines.counters.select(*_INTERVAL_COLUMNS, "campaign_id", "counter")
    enriched = _join_timelines_as_of(
        slots.withColumn("slot_size", slot_size()),
        ["user_id", "slot_size"],
        timelines._replace(
            counters=enrichment.with_creative_sizes(counters, campaigns, creatives)
        ),
        expr(
            "sort_array(collect_list(struct(campaign_id, counter)) FILTER (WHERE counter > 0)) AS freq_counts"
        ),
        where="sizes IS NULL OR array_contains(sizes, slot_size)",
    )
    array_columns = [
        coalesce(name, array()).alias(name)
        for name in ("freq_counts", "recent_categories")
    ]
    return enriched.select("record_id", "user_id", *array_columns)
