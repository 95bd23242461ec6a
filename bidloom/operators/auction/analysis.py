"""Diagnostic and what-if reports for auctions.

Each report runs the auction stages once per slot and derives its scenarios from the top one or two bids,
so the only shuffle after the state lookup is on the pre-aggregated report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
)

from bidloom import outcomes
from bidloom.functions.clock import HOUR_MS, floor_to
from bidloom.functions.money import revenue
from bidloom.operators.auction.core import (
    DEFAULT_SEED,
    SIZE_COLUMNS,
    Auction,
    explode_offers,
    one_offer_per_campaign,
    seeded_tie_breaker,
)
from bidloom.operators.auction.enrichment import with_state
from bidloom.operators.auction.rules import (
    BLOCKING,
    CAPS_AND_SEPARATION,
    FLOOR,
    STATE_FREE_STAGES,
)
from bidloom.operators.auction.shelves import collect_descending, top_bid
from bidloom.operators.inventory.snapshot import Inventory
from bidloom.operators.requests.slots import slot_size
from bidloom.operators.state.user_state import UserState
from bidloom.plans.skew import lookup_join

FLOOR_PERCENTS = (0, 50, 75, 100, 125, 150, 200)
BID_PERCENTS = (50, 100, 125, 150, 200)

# An array whose first two elements are the highest bids that pass the standard stages.
_TOP_TWO_BIDS = collect_descending(
    f"transform(slice({FLOOR.survivors}, 1, 2), at -> offer_bid_price[at])"
)


def _clears_floor(bid: str, floor: str) -> str:
    return f"({floor} <= 0 OR {bid} >= {floor})"


def loss_reasons(slots: DataFrame, inventory: Inventory) -> DataFrame:
    """Count the auctions each active campaign entered, broken down by outcome."""
    outcome_names = ["capped", "separated", "below_floor", "outbid", "top_bid"]
    outcome_counts = (
        Auction(one_offer_per_campaign(inventory.offers()))
        .trace(slots)
        .groupBy("campaign_id")
        .agg(
            count("*").alias("entered"),
            count_if(col("fate").startswith("blocked")).alias("blocked"),
            *(
                count_if(col("fate") == outcome).alias(outcome)
                for outcome in outcome_names
            ),
            expr(
                "avg(if(fate = 'outbid', top_bid - bid_price, NULL)) AS avg_shortfall"
            ),
        )
    )
    campaigns = inventory.serving_campaigns().select("campaign_id")
    return campaigns.join(outcome_counts, "campaign_id", "left").fillna(
        0, ["entered", "blocked", *outcome_names]
    )


def bid_landscape(
    slots: DataFrame, inventory: Inventory, percents: Sequence[int] = BID_PERCENTS
) -> DataFrame:
    """Count the auctions in which each active campaign would clear the floor, win or tie at each trial bid."""

    def build_trial_expr(percent: int) -> str:
        bid = f"bid_price * {percent / 100}D"
        eligible = _clears_floor(bid, "bidfloor")
        return f"""struct(
            count_if({eligible}) AS eligible,
            count_if({eligible} AND rival_bid < {bid}) AS sole_wins,
            count_if({eligible} AND rival_bid = {bid}) AS tied)"""

    screened_slots = Auction(one_offer_per_campaign(inventory.offers())).screen_with(
        slots, best=_TOP_TWO_BIDS
    )
    trials = (
        explode_offers(screened_slots, CAPS_AND_SEPARATION.survivors)
        .withColumn(
            "rival_bid",
            expr("coalesce(get(best, int(bid_price = get(best, 0))), double('-inf'))"),
        )
        .groupBy("campaign_id")
        .agg(expr(f"array({', '.join(map(build_trial_expr, percents))}) AS trials"))
    )
    return (
        inventory.serving_campaigns()
        .join(trials, "campaign_id", "left")
        .select("*", posexplode(lit(list(percents))).alias("at", "bid_percent"))
        .selectExpr(
            "campaign_id",
            "bid_percent",
            "bid_price * (bid_percent / 100) AS trial_bid",
            *(
                f"coalesce(get(trials, at).{name}, 0) AS {name}"
                for name in ("eligible", "sole_wins", "tied")
            ),
        )
    )


def floor_scenarios(
    slots: DataFrame, offers: DataFrame, percents: Sequence[int] = FLOOR_PERCENTS
) -> DataFrame:
    """Compute fills and revenue per slot size with all floors scaled. The floor never changes which bid is highest."""
    auction = Auction(offers, (BLOCKING, CAPS_AND_SEPARATION))
    price = expr(
        f"if({_clears_floor('top_bid', 'bidfloor * (floor_percent / 100)')}, top_bid, NULL)"
    )
    return (
        auction.summarize(slots, top_bid=auction.top_bid)
        .select(slot_size().alias("slot_size"), "bidfloor", "top_bid")
        .withColumn("floor_percent", explode(lit(list(percents))))
        .withColumn("price", price)
        .groupBy("slot_size", "floor_percent")
        .agg(
            count("*").alias("requests"),
            count("price").alias("fills"),
            expr("count(price) / count(*) AS fill_rate"),
            revenue("price").alias("revenue"),
        )
    )


def slot_yield(slots: DataFrame, offers: DataFrame) -> DataFrame:
    """Report fills, no-bid reasons, revenue and the margin over the runner-up campaign per site and slot name."""
    no_bid_reasons = {
        "no_creative": outcomes.NBR_NO_CREATIVE,
        "blocked": outcomes.NBR_BLOCKED,
        "capped_or_separated": outcomes.NBR_CAPPED_OR_SEPARATED,
        "below_floor": outcomes.NBR_BELOW_FLOOR,
    }
    return (
        Auction(one_offer_per_campaign(offers))
        .run(slots, best=_TOP_TWO_BIDS)
        .groupBy(col("site.id").alias("site_id"), "tagid")
        .agg(
            count("*").alias("requests"),
            count("winner_price").alias("fills"),
            *(
                count_if(col("nbr") == nbr).alias(name)
                for name, nbr in no_bid_reasons.items()
            ),
            revenue("winner_price").alias("revenue"),
            expr("avg(winner_price - get(best, 1)) AS avg_margin"),
        )
    )


def tie_shares(
    slots: DataFrame, offers: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare actual wins with those expected under uniform tie-breaking, per creative that ever had the top bid."""
    auction = Auction(offers, draw=seeded_tie_breaker(seed))
    page_top_bids = collect_descending(
        "array(struct(page_bid, array_size(leaders) AS offers))"
    )
    tie_count = "aggregate(filter(leading, page -> page.page_bid = winner.page_bid), 0, (sum, page) -> sum + page.offers)"
    results = auction.screen_with(
        slots, winner=auction.winner(), leading=page_top_bids
    ).withColumn("tied", expr(tie_count))
    return (
        explode_offers(results, "if(page_bid = winner.page_bid, leaders, NULL)")
        .groupBy("creative_id", "campaign_id")
        .agg(
            count("*").alias("top_requests"),
            expr("count_if(tied = 1) AS sole_wins"),
            expr("sum(1 / tied) AS expected_wins"),
            expr("count_if(creative_id = winner.creative_id) AS wins"),
        )
    )


def outage_effect(
    slots: DataFrame, inventory: Inventory, state: UserState
) -> DataFrame:
    """Compare hourly fills and revenue with and without user state.

    Stage order doesn't affect which offers pass all stages, so applying user state last yields the
    top bid both before and after it in a single pass.
    """
    auction = Auction(inventory.offers(), (*STATE_FREE_STAGES, CAPS_AND_SEPARATION))
    enforced_slots = with_state(
        slots.withColumn("fail_open", col("user_id") == ""), state, inventory.campaigns
    )
    return (
        auction.summarize(
            enforced_slots, open_bid=top_bid(FLOOR.survivors), top_bid=auction.top_bid
        )
        .groupBy(floor_to(col("ts_millis"), HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("requests"),
            count("open_bid").alias("fills_open"),
            count("top_bid").alias("fills_enforced"),
            revenue("open_bid").alias("revenue_open"),
            revenue("top_bid").alias("revenue_enforced"),
            expr("count_if(open_bid IS DISTINCT FROM top_bid) AS changed"),
        )
    )


def block_list_hits(slots: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the requests that list each blocklist entry, and the candidates and top bids it removes.

    An entry's matches depend only on the banner size, so both sides are aggregated before the join.
    """
    join_keys = [*SIZE_COLUMNS, "list_name", "entry"]
    request_counts = (
        slots.selectExpr(
            *SIZE_COLUMNS,
            "stack(2, 'bcat', bcat, 'badv', badv) AS (list_name, entries)",
        )
        .withColumn("entry", explode(array_distinct("entries")))
        .filter("entry IS NOT NULL")
        .groupBy(*join_keys)
        .agg(count("*").alias("listings"))
    )
    top_bids = offers.groupBy(*SIZE_COLUMNS).agg(F.max("bid_price").alias("top_bid"))
    candidate_counts = (
        lookup_join(offers, top_bids, SIZE_COLUMNS, spread_by="creative_id")
        .selectExpr(
            "*",
            "stack(2, 'bcat', category, 'badv', advertiser_domain) AS (list_name, entry)",
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("candidates"),
            expr("bool_or(bid_price = top_bid) AS hits_top"),
        )
    )
    return (
        request_counts.join(candidate_counts, join_keys, "left")
        .groupBy("list_name", "entry")
        .agg(
            F.sum("listings").alias("requests"),
            expr("sum(listings * coalesce(candidates, 0)) AS candidates_hit"),
            expr("sum(if(hits_top, listings, 0)) AS top_bids_hit"),
        )
    )
