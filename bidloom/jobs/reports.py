"""Fill, revenue and audience reports from the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.common import resolve_output_dir
from bidloom.operators.reports import delivery, fill, overlap, retries, users
from bidloom.sources.inputs import read_table, read_tables
from bidloom.sources.outputs import publish


def fill_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly auction counts by outcome and the fill rate."""
    return fill.count_outcomes_by_hour(read_table(spark, data_dir, "auction_results"))


def funnel_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of auctions reaching each stage and its candidate drop rate, per minute."""
    return fill.compute_stage_funnel(read_table(spark, data_dir, "auction_results"))


def fill_under_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's fill rate between peak and off-peak minutes.

    A gap between the two means that the system degrades under load.
    """
    return fill.compute_burst_fill_rates(read_table(spark, data_dir, "auction_results"))


def result_impression_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts and revenue between fills and impressions, per day and campaign.

    Billing is based on impressions, so a missing impression is unbilled revenue.
    """
    return fill.reconcile_fills(
        *read_tables(spark, data_dir, "auction_results", "impressions")
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, revenue and mean price per advertiser, per campaign, per category and overall."""
    return delivery.aggregate_revenue_by_grain(
        *read_tables(spark, data_dir, "impressions", "campaigns")
    )


def campaign_reach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, new-user and cumulative reach for each campaign."""
    return delivery.compute_daily_reach(read_table(spark, data_dir, "impressions"))


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each campaign's daily and trailing-week reach from ``reach_sketches``.

    The sketches are persisted so that any other date range can be queried without rescanning the
    impression log.
    """
    sketches = delivery.build_reach_sketches(read_table(spark, data_dir, "impressions"))
    return delivery.estimate_trailing_reach(
        publish(sketches, f"{resolve_output_dir(spark, output_dir)}/reach_sketches")
    )


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's users by impression frequency.

    ``impressions_kept`` is the number of impressions that would remain under a cap at that frequency, which
    helps when choosing a frequency cap.
    """
    return delivery.compute_frequency_distribution(
        read_table(spark, data_dir, "impressions")
    )


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared users for each pair of campaigns with overlapping audiences.

    Campaigns with high overlap bid against each other and add little incremental reach.
    """
    return overlap.compute_audience_overlap(read_table(spark, data_dir, "impressions"))


def user_impression_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, campaigns, spend, and first and last impression times per user."""
    return users.aggregate_user_impressions(read_table(spark, data_dir, "impressions"))


def heavy_user_report(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank the top users by auction count and report their share of traffic.

    These are shared IDs, kiosks or bots, and they determine the skew of anything partitioned by user.
    """
    return users.get_top_users(read_table(spark, data_dir, "auction_results"), top)


def approx_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 0.5% of a day's records, in a single pass with bounded memory."""
    return users.find_heavy_hitters(read_table(spark, data_dir, "auction_results"))


def retry_double_serves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests that were auctioned more than once, with the extra spend from duplicate fills."""
    return retries.find_repeated_auctions(
        read_table(spark, data_dir, "auction_results")
    )
