"""Build the serving snapshot of active campaigns and their creatives."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    raise_error,
)

from bidloom.plans.skew import lookup_join


class Inventory(NamedTuple):
    advertisers: DataFrame
    campaigns: DataFrame
    creatives: DataFrame

    def serving_campaigns(self) -> DataFrame:
        """Return active campaigns with their advertiser's domain. A missing advertiser fails the job."""
        active_campaigns = self.campaigns.filter("active").withColumnRenamed(
            "id", "campaign_id"
        )
        domains = self.advertisers.selectExpr("id AS advertiser_id", "domain")
        orphan_error = raise_error(
            format_string(
                "campaign %s has no advertiser %s", "campaign_id", "advertiser_id"
            )
        )
        return lookup_join(
            active_campaigns, domains, ["advertiser_id"], spread_by="campaign_id"
        ).select(
            "campaign_id",
            "advertiser_id",
            coalesce("domain", orphan_error).alias("advertiser_domain"),
            "category",
            col("bid_price").cast("double"),
            "frequency_cap",
        )

    def snapshot(self) -> DataFrame:
        """Return one row per active campaign, with an array of its creatives sorted by ID."""
        creatives_by_campaign = self.creatives.groupBy("campaign_id").agg(
            expr(
                "sort_array(collect_list(struct(id, width, height, markup))) AS creatives"
            )
        )
        return (
            self.serving_campaigns()
            .join(creatives_by_campaign, "campaign_id", "left")
            .withColumn("creatives", coalesce("creatives", array()))
        )

    def offers(self) -> DataFrame:
        """Return one row per creative of an active campaign, the inventory format that auctions expect."""
        creatives = self.creatives.selectExpr(
            "id AS creative_id", "campaign_id", "width", "height", "markup"
        )
        return lookup_join(
            creatives,
            self.serving_campaigns(),
            ["campaign_id"],
            "inner",
            spread_by="creative_id",
        )


def get_snapshot_offers(snapshot: DataFrame) -> DataFrame:
    """Flatten a published snapshot into one offer per creative."""
    return (
        snapshot.select("*", inline("creatives"))
        .drop("creatives")
        .withColumnRenamed("id", "creative_id")
    )


def join_campaign_columns(
    df: DataFrame,
    campaigns: DataFrame,
    *columns: str,
    how: str = "left",
    spread_by: str = "record_id",
) -> DataFrame:
    """Join the given campaign columns on ``campaign_id``, without filtering out inactive campaigns."""
    attributes = campaigns.select(col("id").alias("campaign_id"), *columns)
    return lookup_join(df, attributes, ["campaign_id"], how, spread_by=spread_by)
