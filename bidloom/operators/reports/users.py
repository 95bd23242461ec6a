"""Per-user activity reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
)

from bidloom.functions.clock import utc_date
from bidloom.functions.money import revenue
from bidloom.outcomes import is_filled
from bidloom.plans.records import deduplicate_records


def aggregate_user_impressions(impressions: DataFrame) -> DataFrame:
    """Return each user's impression and campaign counts, spend, first and last timestamps, and most seen campaign."""
    return (
        deduplicate_records(impressions, "user_id", "campaign_id", "price", "ts_millis")
        .groupBy("user_id", "campaign_id")
        .agg(
            count("*").alias("seen"),
            F.sum("price").alias("prices"),
            F.min("ts_millis").alias("first"),
            F.max("ts_millis").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("seen").alias("impressions"),
            count("*").alias("campaigns"),
            revenue("prices").alias("spend"),
            F.min("first").alias("first_ts_millis"),
            F.max("last").alias("last_ts_millis"),
            expr("min(struct(-seen, campaign_id)).campaign_id AS top_campaign_id"),
        )
    )


def get_top_users(results: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` users by auction count, with their share of all traffic and ratio to the median user."""
    user_counts = (
        deduplicate_records(results, "user_id", is_filled().alias("filled"))
        .groupBy("user_id")
        .agg(count("*").alias("auctions"), count_if("filled").alias("fills"))
    )
    # The exact median buffers one entry per distinct count, which is fewer than sqrt(2n) entries for n auctions.
    overall_stats = user_counts.agg(
        expr("struct(sum(auctions) AS total, median(auctions) AS median)")
    ).scalar()
    window_sql = "OVER (ORDER BY auctions DESC, user_id)"
    return (
        user_counts.orderBy(desc("auctions"), "user_id")
        .limit(top_n)
        .selectExpr(
            "*",
            f"row_number() {window_sql} AS user_rank",
            f"sum(auctions) {window_sql} AS so_far",
        )
        .withColumn("overall", overall_stats)
        .selectExpr(
            "user_rank",
            "user_id",
            "auctions",
            "fills",
            "auctions / overall.total AS traffic_share",
            "so_far / overall.total AS cumulative_share",
            "auctions / overall.median AS times_median",
        )
    )


def find_heavy_hitters(
    results: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find users with at least ``min_share`` of each date's rows, using a frequent-items sketch.

    The estimation error is at most ``tolerance / 2`` of the date's rows, so every such user is returned and
    none below ``min_share - tolerance`` is. Duplicate records are counted because they also add consumer load.
    """
    # A sketch that tracks m items has an error below 3.5 / m of the row count.
    max_items_tracked = math.ceil(7 / tolerance)
    cutoff = min_share - tolerance / 2
    frequent_users = call_function(
        "approx_top_k",
        "user_id",
        lit(math.ceil(1 / (min_share - tolerance))),
        lit(max_items_tracked),
    )
    return (
        results.groupBy(utc_date(col("ts_millis")).alias("event_date"))
        .agg(frequent_users.alias("frequent"), count("*").alias("day_rows"))
        .select(
            "event_date",
            inline("frequent").alias("user_id", "estimated_rows"),
            "day_rows",
        )
        .filter(col("estimated_rows") >= col("day_rows") * cutoff)
    )
