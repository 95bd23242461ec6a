"""Campaign revenue, reach and frequency reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from bidloom.functions.clock import utc_date
from bidloom.functions.money import revenue
from bidloom.operators.inventory.snapshot import join_campaign_columns
from bidloom.plans.records import deduplicate_records

# HyperLogLog sketches of at most 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def aggregate_revenue_by_grain(
    impressions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate impressions and revenue in total, per advertiser, per campaign and per category."""
    base_totals = (
        deduplicate_records(impressions, "campaign_id", "category", "price")
        .groupBy("campaign_id", "category")
        .agg(count("*").alias("served"), F.sum("price").alias("prices"))
    )
    dimensions = ["advertiser_id", "campaign_id", "category"]
    grain_sql = """
        CASE WHEN grouping(campaign_id) = 0 THEN 'campaign' WHEN grouping(advertiser_id) = 0 THEN 'advertiser'
             WHEN grouping(category) = 0 THEN 'category' ELSE 'total' END AS grain
    """
    return (
        join_campaign_columns(
            base_totals, campaigns, "advertiser_id", spread_by="category"
        )
        .groupingSets(
            [[], ["advertiser_id"], ["advertiser_id", "campaign_id"], ["category"]],
            *dimensions,
        )
        .agg(
            expr(grain_sql),
            F.sum("served").alias("impressions"),
            revenue("prices").alias("revenue"),
            expr("sum(prices) / sum(served) AS avg_cpm"),
        )
        .select("grain", *dimensions, "impressions", "revenue", "avg_cpm")
    )


def compute_daily_reach(impressions: DataFrame) -> DataFrame:
    """Count impressions and unique, new and cumulative users per campaign and date."""
    date_window = Window.partitionBy("campaign_id").orderBy("event_date")
    return (
        deduplicate_records(
            impressions,
            "campaign_id",
            "user_id",
            utc_date(col("ts_millis")).alias("event_date"),
        )
        .groupBy("campaign_id", "user_id", "event_date")
        .agg(count("*").alias("impressions"))
        .withColumn(
            "first_date",
            F.min("event_date").over(Window.partitionBy("campaign_id", "user_id")),
        )
        .groupBy("campaign_id", "event_date")
        .agg(
            F.sum("impressions").alias("impressions"),
            count("*").alias("users"),
            expr("count_if(event_date = first_date) AS new_users"),
        )
        .withColumn("cumulative_users", F.sum("new_users").over(date_window))
    )


def build_reach_sketches(impressions: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of users per campaign and date."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION).alias("sketch")
    return impressions.groupBy(
        "campaign_id", utc_date(col("ts_millis")).alias("event_date")
    ).agg(sketch)


def estimate_reach_between(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Estimate each campaign's unique users from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches.filter(col("event_date").between(start_date, end_date))
        .groupBy("campaign_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
    )


def estimate_trailing_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate unique users for each sketch's date and for the trailing window of ``days`` days ending on it."""
    return (
        sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("campaign_id", date_add("event_date", "age").alias("event_date"))
        .agg(
            expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS users_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"users_{days}d"),
        )
        .filter("users_1d IS NOT NULL")
    )


def compute_frequency_distribution(impressions: DataFrame) -> DataFrame:
    """Count users per campaign and frequency, and the impressions a lifetime cap at that frequency would retain."""
    # A campaign with n impressions has fewer than sqrt(2n) distinct frequencies.
    frequency_window = Window.partitionBy("campaign_id").orderBy("frequency")
    users_above = F.sum("users").over(Window.partitionBy("campaign_id")) - F.sum(
        "users"
    ).over(frequency_window)
    retained_impressions = F.sum(col("users") * col("frequency")).over(
        frequency_window
    ) + users_above * col("frequency")
    return (
        deduplicate_records(impressions, "campaign_id", "user_id")
        .groupBy("campaign_id", "user_id")
        .agg(count("*").alias("frequency"))
        .groupBy("campaign_id", "frequency")
        .agg(count("*").alias("users"))
        .withColumns(
            {
                "users_at_least": users_above + col("users"),
                "impressions_kept": retained_impressions,
            }
        )
    )
