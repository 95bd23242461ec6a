"""Find exact winners when the inventory is too large to evaluate against every slot.

Slots are evaluated against a shortlist: the top campaigns per advertiser and category, the top
advertisers per category, and the top categories. The offers pruned from a group are replaced by a
placeholder with their highest bid and only the attributes that the group shares. A placeholder is
therefore an upper bound: it passes at least as many stages as any offer it replaces. A slot whose
result is determined by a real offer is settled; the few others are retried with a longer shortlist.
Most slots are settled by the top offer of some category, so the first attempt uses only those offers
and their placeholders.

This determines the winning price. A tie-break among all offers of the slot's size at that price then
selects the winner.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from bidloom.operators.auction.core import (
    DEFAULT_SEED,
    OFFER_COLUMNS,
    SIZE_COLUMNS,
    Auction,
    one_offer_per_campaign,
)
from bidloom.operators.auction.enrichment import (
    RESTRICTION_COLUMNS,
    restrictions,
    with_restrictions,
)
from bidloom.operators.auction.shelves import PageAggregate
from bidloom.operators.auction.ties import WINNER, Ties
from bidloom.operators.state.user_state import UserState
from bidloom.plans.sizing import repartition_before_join
from bidloom.sources.scratch import materialize

_CATEGORIES_PER_DEPTH = 16
_DEPTH_GROWTH = 8
_LIST_COLUMNS = ("bcat", "badv", *RESTRICTION_COLUMNS)
_SLOT_COLUMNS = ("record_id", *SIZE_COLUMNS, "bidfloor", *_LIST_COLUMNS)


def _top_offers(members: DataFrame, group_keys: Sequence[str], depth: int) -> DataFrame:
    """Keep the offers of the top ``depth`` members per size and ``group_keys``, plus a placeholder for the rest."""
    placeholder = {
        name: col(name) if name in group_keys else lit(None).cast("string")
        for name in OFFER_COLUMNS
    }
    placeholder["bid_price"] = coalesce("strength", lit(0.0))
    placeholder["frequency_cap"] = col("strength").isNotNull().cast("int")
    placeholder_array = array(
        struct(*(value.alias(name) for name, value in placeholder.items()))
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives a whole group.
    rank = row_number().over(
        Window.partitionBy(*SIZE_COLUMNS, *group_keys).orderBy(
            desc("strength"), "first_id"
        )
    )
    return (
        members.withColumn("place", rank)
        .filter(col("place") <= depth + 1)
        .groupBy(*SIZE_COLUMNS, *group_keys)
        .agg(
            F.max("strength").alias("strength"),
            F.min("first_id").alias("first_id"),
            flatten(
                collect_list(
                    when(col("place") <= depth, col("offers")).otherwise(
                        placeholder_array
                    )
                )
            ).alias("offers"),
        )
    )


def build_shortlist(offers: DataFrame, depth: int) -> DataFrame:
    """Build the offer shortlist for the given depth. Placeholders have a null creative_id and campaign_id."""
    campaigns = one_offer_per_campaign(offers).select(
        "*",
        expr("if(frequency_cap > 0, bid_price, NULL) AS strength"),
        col("campaign_id").alias("first_id"),
        array(struct(*OFFER_COLUMNS)).alias("offers"),
    )
    advertisers = _top_offers(campaigns, ["category", "advertiser_domain"], depth)
    categories = _top_offers(advertisers, ["category"], depth)
    return _top_offers(categories, [], depth * _CATEGORIES_PER_DEPTH).select(
        *SIZE_COLUMNS, inline("offers")
    )


def _top_offer_per_category(shortlist: DataFrame) -> DataFrame:
    """Prune a shortlist to the top offer per category, plus a placeholder for the category's other offers."""
    members = shortlist.select(
        "*",
        expr("if(frequency_cap <= 0, NULL, bid_price) AS strength"),
        struct(col("campaign_id").isNull(), "campaign_id").alias("first_id"),
        array(struct(*OFFER_COLUMNS)).alias("offers"),
    )
    return _top_offers(members, ["category"], 1).select(*SIZE_COLUMNS, inline("offers"))


def _expanding_shortlists(offers: DataFrame, depth: int) -> Iterator[DataFrame]:
    shortlist = materialize(build_shortlist(offers, depth), "shortlist")
    yield materialize(_top_offer_per_category(shortlist), "heads")
    while True:
        yield shortlist
        depth *= _DEPTH_GROWTH
        shortlist = materialize(build_shortlist(offers, depth), "shortlist")


def _evaluate_shortlist(slots: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Return each slot's no-bid reason or price. A slot is ``settled`` unless a placeholder beats every real offer."""
    auction = Auction(shortlist, spread=False)

    def build_step_case(depth: int, positions: str) -> str:
        has_real_offer = f"exists({positions}, at -> offer_creative_id[at] IS NOT NULL)"
        return f"WHEN size({positions}) > 0 THEN named_struct('depth', {depth}, 'bid', page_bid, 'real', {has_real_offer})"

    steps = [*auction.steps[:-1], "leaders"]
    farthest_step = PageAggregate(
        f"CASE {' '.join(reversed([build_step_case(*step) for step in enumerate(steps)]))} END"
    )
    return auction.run(slots, farthest=farthest_step).selectExpr(
        *_SLOT_COLUMNS,
        "nbr",
        "winner_price AS price",
        "coalesce(farthest.real, true) AS settled",
    )


def _evaluate_and_draw(
    slots: DataFrame, shortlist: DataFrame, tie_breaker: Ties
) -> DataFrame:
    """Evaluate the shortlist and run the first tie-break in one pass. List columns are set to null for ``done`` slots."""
    evaluated = tie_breaker.first_draw(
        _evaluate_shortlist(slots, shortlist).withColumnRenamed("nbr", "reason")
    )
    flagged = evaluated.selectExpr(
        "*",
        "settled AND (reason IS NOT NULL OR winner_creative_id IS NOT NULL) AS done",
    )
    return flagged.withColumns(
        {name: expr(f"if(done, NULL, {name})") for name in _LIST_COLUMNS}
    )


def find_winners(
    slots: DataFrame,
    offers: DataFrame,
    state: UserState,
    seed: int = DEFAULT_SEED,
    depth: int = 3,
) -> DataFrame:
    """Return each slot's exact no-bid reason, or price and winner, under the standard stages. Ties break uniformly."""
    offers = materialize(offers.select(*SIZE_COLUMNS, *OFFER_COLUMNS), "offers")
    caps = offers.selectExpr("campaign_id AS id", "frequency_cap").distinct()
    user_restrictions = materialize(restrictions(state, caps), "restrictions")
    slots = with_restrictions(
        repartition_before_join(slots, user_restrictions, "record_id"),
        user_restrictions,
    ).select(*_SLOT_COLUMNS)
    results = []
    winner_columns = (*WINNER, "price AS winner_price")
    for shortlist in _expanding_shortlists(offers, depth):
        tie_breaker = Ties(offers, shortlist, seed)
        attempt = materialize(
            _evaluate_and_draw(slots, shortlist, tie_breaker), "attempt"
        )
        results.append(
            attempt.filter("done").selectExpr(
                "record_id", "reason AS nbr", *winner_columns
            )
        )
        pending_tie_count, unsettled_count = attempt.selectExpr(
            "count_if(settled AND NOT done)", "count_if(NOT settled)"
        ).first()
        if pending_tie_count:
            tie_winners = tie_breaker.further_draws(
                attempt.filter("settled AND NOT done").select(*_SLOT_COLUMNS, "price")
            )
            results += [
                df.selectExpr("record_id", "int(NULL) AS nbr", *winner_columns)
                for df in tie_winners
            ]
        if not unsettled_count:
            break
        slots = attempt.filter("NOT settled").select(*_SLOT_COLUMNS)
    return reduce(DataFrame.unionByName, results)
