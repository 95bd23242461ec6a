"""Compare the inventory against requested slots and served impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, posexplode

from bidloom.operators.inventory.snapshot import join_campaign_columns
from bidloom.plans.records import deduplicate_records
from bidloom.plans.skew import lookup_join


def compute_demand_and_supply(
    bid_requests: DataFrame, campaigns: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Aggregate requested slots and matching active inventory by banner size."""
    demand = (
        bid_requests.select(posexplode("imp.banner").alias("position", "banner"))
        .groupBy(col("banner.w").alias("width"), col("banner.h").alias("height"))
        .agg(
            expr("count_if(position = 0) AS first_imps"),
            expr("count_if(position > 0) AS ignored_imps"),
        )
    )
    supply = (
        join_campaign_columns(
            creatives,
            campaigns.filter("active"),
            "active",
            "category",
            "bid_price",
            spread_by="id",
        )
        .groupBy("width", "height")
        .agg(
            count("active").alias("active_creatives"),
            expr("count(DISTINCT if(active, campaign_id, NULL)) AS active_campaigns"),
            count_distinct("category").alias("categories"),
            F.max("bid_price").alias("top_bid"),
        )
    )
    count_columns = [
        "first_imps",
        "ignored_imps",
        "active_creatives",
        "active_campaigns",
        "categories",
    ]
    return demand.join(supply, ["width", "height"], "full").fillna(0, count_columns)


def detect_inventory_drift(
    impressions: DataFrame, campaigns: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Count impressions per campaign whose price, category or creative does not match the current inventory."""
    served = deduplicate_records(
        impressions,
        "campaign_id",
        "creative_id",
        "price",
        col("category").alias("served_category"),
    )
    creative_owners = creatives.selectExpr(
        "id AS creative_id", "campaign_id AS owner_id"
    )
    served_with_owner = lookup_join(served, creative_owners, ["creative_id"])
    status = expr(
        "CASE WHEN active THEN 'active' WHEN NOT active THEN 'inactive' ELSE 'unknown' END AS status"
    )
    return (
        join_campaign_columns(
            served_with_owner,
            campaigns,
            "active",
            "advertiser_id",
            "bid_price",
            "category",
        )
        .groupBy("campaign_id", status, "advertiser_id")
        .agg(
            count("*").alias("impressions"),
            expr("count_if(price <> double(bid_price)) AS price_differs"),
            expr("count_if(served_category <> category) AS category_differs"),
            expr("count_if(owner_id IS DISTINCT FROM campaign_id) AS creative_differs"),
        )
    )
