"""Compute the exact overlap between campaign audiences.

The cost scales with the campaign pairs that actually co-occur for each user. Pairs are aggregated map-side, so
only one count per task and pair is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, collect_list, count, explode, row_number

from bidloom.plans.sizing import get_shuffle_partitions


def _count_shared_users(user_campaigns: DataFrame, tile_width: int) -> DataFrame:
    """Count shared users per campaign pair. To limit skew, tile each user's campaigns and repartition by tile pair."""
    campaign_rank = row_number().over(
        Window.partitionBy("user_id").orderBy("campaign_id")
    )
    tiles = (
        user_campaigns.withColumn("tile", ceil(campaign_rank / tile_width))
        .groupBy("user_id", "tile")
        .agg(collect_list("campaign_id"))
    )
    return (
        tiles.toDF("user_id", "tile_a", "campaigns_a")
        .join(tiles.toDF("user_id", "tile_b", "campaigns_b"), "user_id")
        .filter("tile_a < tile_b OR (tile_a = tile_b AND size(campaigns_a) > 1)")
        .repartition(
            get_shuffle_partitions(user_campaigns), "user_id", "tile_a", "tile_b"
        )
        .select(explode("campaigns_a").alias("campaign_a"), "campaigns_b")
        .select("campaign_a", explode("campaigns_b").alias("campaign_b"))
        .filter("campaign_a < campaign_b")
        .groupBy("campaign_a", "campaign_b")
        .agg(count("*").alias("shared_users"))
    )


def compute_audience_overlap(
    impressions: DataFrame, tile_width: int = 512
) -> DataFrame:
    """Return audience sizes, intersection size and Jaccard index for each campaign pair with a shared user."""
    user_campaigns = impressions.select("user_id", "campaign_id").distinct()
    pairs = _count_shared_users(user_campaigns, tile_width)
    audience_sizes = user_campaigns.groupBy("campaign_id").count()
    for side in "ab":
        pairs = pairs.join(
            audience_sizes.toDF(f"campaign_{side}", f"users_{side}"), f"campaign_{side}"
        )
    return pairs.selectExpr(
        "campaign_a",
        "campaign_b",
        "users_a",
        "users_b",
        "shared_users",
        "shared_users / (users_a + users_b - shared_users) AS jaccard",
    )
