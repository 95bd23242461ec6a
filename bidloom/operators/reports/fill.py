"""Auction fill rate, funnel and reconciliation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit

from bidloom import outcomes
from bidloom.functions.clock import HOUR_MS, MINUTE_MS, floor_to, utc_date
from bidloom.functions.money import revenue
from bidloom.outcomes import FUNNEL_COLUMNS, is_filled
from bidloom.plans.records import deduplicate_records

FUNNEL_STAGES = ("initial", "blocking", "freq+compsep", "floor", "selection")

# A minute is a burst if it has at least this many times the mean per-minute traffic of its hour.
BURST_FACTOR = 3


def count_outcomes_by_hour(results: DataFrame) -> DataFrame:
    """Count auctions by outcome for each hour. Unknown outcomes count as no_fill_other."""
    known_outcomes = [
        outcome for outcome in outcomes.OUTCOMES if outcome != outcomes.NO_FILL_OTHER
    ]
    outcome = col("outcome")
    no_creative = (outcome == outcomes.NO_FILL_BLOCKING) & (
        col("candidates_initial") == 0
    )
    return (
        deduplicate_records(
            results,
            floor_to(col("ts_millis"), HOUR_MS).alias("hour_ms"),
            outcome,
            no_creative.alias("no_creative"),
        )
        .groupBy("hour_ms")
        .agg(
            count("*").alias("auctions"),
            *(count_if(outcome == name).alias(name.lower()) for name in known_outcomes),
            count_if(~outcome.isin(known_outcomes)).alias("no_fill_other"),
            count_if("no_creative").alias("no_creative"),
        )
        .withColumn("fill_rate", expr("filled / auctions"))
    )


def compute_stage_funnel(results: DataFrame) -> DataFrame:
    """Summarize remaining candidates per minute and stage, over the auctions that reached that stage."""
    stage_columns = [*FUNNEL_COLUMNS, "selected"]

    def build_stage_sql(index: int, stage: str) -> str:
        reached_filter = f"FILTER (WHERE {' AND '.join(['true', *(f'{name} > 0' for name in stage_columns[:index])])})"
        input_count_sql = (
            f"sum({stage_columns[index - 1]}) {reached_filter}" if index else "NULL"
        )
        return f"""named_struct(
            'stage', '{stage}',
            'reached', count(*) {reached_filter},
            'emptied', count_if({stage_columns[index]} <= 0) {reached_filter},
            'avg_surviving', avg({stage_columns[index]}) {reached_filter},
            'drop_ratio', 1 - sum({stage_columns[index]}) {reached_filter} / {input_count_sql})"""

    minute = floor_to(col("ts_millis"), MINUTE_MS).alias("minute_ms")
    return (
        deduplicate_records(
            results, minute, *FUNNEL_COLUMNS, is_filled().cast("int").alias("selected")
        )
        .groupBy("minute_ms")
        .agg(
            array(
                *(
                    expr(build_stage_sql(index, stage))
                    for index, stage in enumerate(FUNNEL_STAGES)
                )
            ).alias("stages")
        )
        .select("minute_ms", inline("stages"))
        .filter("reached > 0")
    )


def compute_burst_fill_rates(results: DataFrame) -> DataFrame:
    """Compare the fill rates of burst and non-burst minutes for each date."""
    minute = floor_to(col("ts_millis"), MINUTE_MS).alias("minute_ms")
    hour_total_sql = (
        f"sum(auctions) OVER (PARTITION BY minute_ms - pmod(minute_ms, {HOUR_MS}))"
    )
    return (
        deduplicate_records(results, minute, is_filled().alias("filled"))
        .groupBy("minute_ms")
        .agg(count("*").alias("auctions"), count_if("filled").alias("fills"))
        .withColumn(
            "burst",
            expr(
                f"auctions * {HOUR_MS // MINUTE_MS} >= {BURST_FACTOR} * {hour_total_sql}"
            ),
        )
        .groupBy(utc_date(col("minute_ms")).alias("event_date"))
        .agg(
            count_if("burst").alias("burst_minutes"),
            expr("sum(if(burst, auctions, 0)) AS burst_auctions"),
            expr("sum(if(burst, 0, auctions)) AS calm_auctions"),
            expr(
                "try_divide(sum(if(burst, fills, 0)), sum(if(burst, auctions, 0))) AS burst_fill_rate"
            ),
            expr(
                "try_divide(sum(if(burst, 0, fills)), sum(if(burst, 0, auctions))) AS calm_fill_rate"
            ),
            F.max("auctions").alias("peak_per_minute"),
        )
    )


def reconcile_fills(results: DataFrame, impressions: DataFrame) -> DataFrame:
    """Reconcile fills with impressions per date and campaign, counting each side's missing records at user level."""
    event_date = utc_date(col("ts_millis")).alias("event_date")
    fills = results.filter(is_filled()).selectExpr(
        "*", "winner_campaign_id AS campaign_id", "winner_price AS price"
    )
    tagged_logs = [
        deduplicate_records(
            log, event_date, "campaign_id", "user_id", "price"
        ).withColumn("is_fill", lit(is_fill))
        for log, is_fill in ((fills, True), (impressions, False))
    ]
    metric_columns = ("fills", "impressions", "fill_revenue", "impression_revenue")
    return (
        DataFrame.unionByName(*tagged_logs)
        .groupBy("event_date", "campaign_id", "user_id")
        .agg(
            expr("count_if(is_fill) AS fills"),
            expr("count_if(NOT is_fill) AS impressions"),
            revenue(expr("if(is_fill, price, NULL)")).alias("fill_revenue"),
            revenue(expr("if(is_fill, NULL, price)")).alias("impression_revenue"),
        )
        .groupBy("event_date", "campaign_id")
        .agg(
            *(F.sum(name).alias(name) for name in metric_columns),
            expr("sum(greatest(fills - impressions, 0)) AS missing_impressions"),
            expr("sum(greatest(impressions - fills, 0)) AS missing_results"),
        )
    )
