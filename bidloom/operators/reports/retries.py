"""Detect client retries. The bid path treats each retry as a new request, so one slot can be billed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, size, when

from bidloom.outcomes import is_filled
from bidloom.plans.records import deduplicate_records

REQUEST_KEYS = ("request_id", "user_id", "imp_id")


def find_repeated_auctions(results: DataFrame) -> DataFrame:
    """Return requests that were auctioned more than once, with the extra spend from fills after the first."""
    fill = when(
        is_filled(),
        expr("struct(ts_millis, record_id, coalesce(winner_price, 0D) AS price)"),
    )
    campaign_id = when(is_filled(), col("winner_campaign_id"))
    return (
        deduplicate_records(
            results,
            *REQUEST_KEYS,
            "ts_millis",
            fill.alias("fill"),
            campaign_id.alias("campaign_id"),
        )
        .groupBy(*REQUEST_KEYS)
        .agg(
            count("*").alias("auctions"),
            F.min("ts_millis").alias("first_ts_millis"),
            F.max("ts_millis").alias("last_ts_millis"),
            count("fill").alias("fills"),
            size(collect_set("campaign_id")).cast("bigint").alias("campaigns"),
            expr("min(fill).record_id AS first_fill_record_id"),
            expr(
                "coalesce(sum(fill.price) - min(fill).price, 0D) / 1000 AS extra_spend"
            ),
        )
        .filter("auctions > 1")
    )
