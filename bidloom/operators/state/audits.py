"""Audits of frequency cap enforcement, competitive separation and state size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    lag,
    lit,
    struct,
)

from bidloom.functions.clock import (
    DAY_MS,
    HOUR_MS,
    ceil_to,
    floor_to,
    multiples_between,
    utc_date,
)
from bidloom.operators.inventory.snapshot import join_campaign_columns
from bidloom.operators.state.counters import (
    USER_CAMPAIGN_KEYS,
    assign_windows,
    get_live_counters,
    compute_running_counters,
)
from bidloom.plans.records import deduplicate_records
from bidloom.plans.running import (
    with_running_aggregates,
    with_running_aggregates_by_range,
    with_row_number,
)
from bidloom.plans.skew import lookup_join
from bidloom.policy import DEFAULT_POLICY, StatePolicy


def compute_cap_usage(
    impressions: DataFrame, campaigns: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count each campaign's live counters and how many are at or over the frequency cap."""
    counter_histogram = (
        get_live_counters(impressions, policy)
        .groupBy("campaign_id", "counter")
        .agg(count("*").alias("users"))
    )
    return (
        campaigns.selectExpr("id AS campaign_id", "frequency_cap")
        .join(counter_histogram, "campaign_id", "left")
        .groupBy("campaign_id", "frequency_cap")
        .agg(
            expr("coalesce(sum(users), 0) AS live_users"),
            expr("sum(if(counter = frequency_cap, users, 0)) AS at_cap"),
            expr("sum(if(counter > frequency_cap, users, 0)) AS over_cap"),
        )
        .withColumn("capped_share", expr("try_divide(at_cap + over_cap, live_users)"))
    )


def find_over_cap_impressions(
    impressions: DataFrame, campaigns: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return impressions over their campaign's cap. The cause is 'lag' if the visible counter was still below the cap.

    An impression's position in a run is the counter before its window plus its row number within the window,
    so only windows that end above the cap need their impressions sorted.
    """
    window_keys = [*USER_CAMPAIGN_KEYS, "window_end_ms"]
    served = assign_windows(
        deduplicate_records(impressions, *USER_CAMPAIGN_KEYS, "ts_millis"), policy
    )
    counters = compute_running_counters(
        served.groupBy(*window_keys).agg(count("*").alias("added")), policy
    )

    # Exactly one earlier window becomes visible during each window, ``visibility_offset_ms`` after the start.
    lag_windows, visibility_offset_ms = divmod(policy.disorder_ms, policy.window_ms)

    def get_visible_count(num_hidden_windows: int) -> Column:
        hidden_frame = (
            Window.partitionBy(*USER_CAMPAIGN_KEYS)
            .orderBy("window_end_ms")
            .rangeBetween(-num_hidden_windows * policy.window_ms, 0)
        )
        return greatest(col("counter") - F.sum("added").over(hidden_frame), lit(0))

    visible_counts = counters.withColumns(
        {
            "early": get_visible_count(lag_windows + 1),
            "later": get_visible_count(lag_windows),
        }
    )
    counts_with_caps = join_campaign_columns(
        visible_counts, campaigns, "frequency_cap", how="inner", spread_by="user_id"
    )
    candidates = lookup_join(
        served, counts_with_caps.filter("counter > frequency_cap"), window_keys, "inner"
    )
    return (
        with_row_number(candidates, window_keys, ["ts_millis", "record_id"], "place")
        .withColumn("run_position", expr("counter - added + place"))
        .filter("run_position > frequency_cap")
        .withColumn(
            "visible_count",
            expr(
                f"if(pmod(ts_millis, {policy.window_ms}) < {visibility_offset_ms}, early, later)"
            ),
        )
        .withColumn(
            "cause", expr("if(visible_count < frequency_cap, 'lag', 'not_enforced')")
        )
        .select(
            "record_id",
            *USER_CAMPAIGN_KEYS,
            "ts_millis",
            "run_position",
            "visible_count",
            "cause",
        )
    )


def count_category_repeats(
    impressions: DataFrame, campaigns: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count how often a user was served the same category again within the history window, per date and category."""
    served = join_campaign_columns(
        deduplicate_records(impressions, *USER_CAMPAIGN_KEYS, "category", "ts_millis"),
        campaigns,
        "advertiser_id",
    )
    ts = col("ts_millis")
    previous_ts = col("previous.ts_millis")
    with_previous = with_running_aggregates_by_range(
        served.drop("campaign_id"),
        ["user_id", "category"],
        ["ts_millis", "record_id"],
        previous=(F.max, struct(ts, "record_id", "advertiser_id")),
    )
    is_repeat = ts - previous_ts < policy.history_ms
    return with_previous.groupBy(utc_date(ts).alias("event_date"), "category").agg(
        count("*").alias("impressions"),
        count_if(is_repeat).alias("repeats"),
        count_if(
            is_repeat & (ts < policy.visible_from(policy.window_end(previous_ts)))
        ).alias("hidden_repeats"),
        count_if(is_repeat & expr("advertiser_id <> previous.advertiser_id")).alias(
            "rival_repeats"
        ),
    )


def _count_active_keys_by_hour(
    active_ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count active (``alive``) and first-seen (``born``) keys at each full hour, from each key's overlapping hour ranges."""
    previous_last_hour = lag("last_hour").over(
        Window.partitionBy(*keys).orderBy("first_hour")
    )
    return (
        active_ranges.groupBy(*keys, "first_hour")
        .agg(F.max("last_hour").alias("last_hour"))
        .withColumn("covered", previous_last_hour)
        .groupBy(
            greatest("first_hour", col("covered") + HOUR_MS).alias("from_hour"),
            "last_hour",
        )
        .agg(count("*").alias("alive"), expr("count_if(covered IS NULL) AS born"))
        .withColumn(
            "hour_ms",
            explode_outer(
                multiples_between(col("from_hour"), col("last_hour"), HOUR_MS)
            ),
        )
        .groupBy(coalesce("hour_ms", "from_hour").alias("hour"))
        .agg(
            expr("sum(if(hour_ms IS NULL, 0, alive)) AS alive"),
            expr("sum(if(hour_ms > from_hour, 0, born)) AS born"),
        )
        .withColumnRenamed("hour", "hour_ms")
    )


def compute_state_size_by_hour(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count live counters, their users and users with a history at each full hour that has a live counter."""
    window_end = col("window_end_ms")
    active_ranges = assign_windows(impressions, policy).select(
        *USER_CAMPAIGN_KEYS,
        ceil_to(policy.visible_from(window_end), HOUR_MS).alias("first_hour"),
        floor_to(policy.expiry(window_end), HOUR_MS).alias("last_hour"),
    )
    hour = col("hour_ms")
    hourly_users = with_running_aggregates(
        _count_active_keys_by_hour(active_ranges, ["user_id"]),
        [],
        [hour],
        floor_to(hour, 365 * DAY_MS),
        earlier=(F.sum, col("born")),
    ).selectExpr(
        "hour_ms", "alive AS live_users", "coalesce(earlier, 0) + born AS history_users"
    )
    hourly_counters = (
        _count_active_keys_by_hour(active_ranges, USER_CAMPAIGN_KEYS)
        .filter("alive > 0")
        .selectExpr("hour_ms", "alive AS live_counters")
    )
    return hourly_counters.join(hourly_users, "hour_ms")
