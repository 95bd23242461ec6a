"""Rolling impression counters.

A counter is not a sliding sum. Each write refreshes its TTL to the cap window, and it resets only
after a gap longer than that. The writes between two such gaps form a run.

Impressions are pre-aggregated to one write per key and window. The rows sorted per key are therefore
bounded by the number of windows (8,640 a day), regardless of how many impressions the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from bidloom.plans.records import deduplicate_records
from bidloom.policy import DEFAULT_POLICY, StatePolicy

USER_CAMPAIGN_KEYS = ("user_id", "campaign_id")


def assign_windows(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    return impressions.withColumn("window_end_ms", policy.window_end(col("ts_millis")))


def first_category() -> Column:
    """Return an aggregate expression for the category of the first impression to arrive."""
    return min_by("category", struct("arrived_ms", "record_id")).alias("category")


def count_by_window(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count distinct impressions per user, campaign and window, keeping the category of the first to arrive."""
    return (
        deduplicate_records(
            assign_windows(impressions, policy),
            *USER_CAMPAIGN_KEYS,
            "window_end_ms",
            "category",
            "arrived_ms",
        )
        .groupBy(*USER_CAMPAIGN_KEYS, "window_end_ms")
        .agg(first_category(), count("*").alias("impressions"))
    )


def build_counter_writes(
    windowed: DataFrame, keys: Sequence[str] = USER_CAMPAIGN_KEYS
) -> DataFrame:
    """Build one write per key and window; ``added`` is the number of distinct impressions."""
    return (
        deduplicate_records(windowed, *keys, "window_end_ms")
        .groupBy(*keys, "window_end_ms")
        .agg(count("*").alias("added"))
    )


def compute_running_counters(
    writes: DataFrame,
    policy: StatePolicy = DEFAULT_POLICY,
    keys: Sequence[str] = USER_CAMPAIGN_KEYS,
) -> DataFrame:
    """Add ``counter``, the value after each write, and ``run``, the window end of the run's first write."""
    key_window = Window.partitionBy(*keys).orderBy("window_end_ms")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    continues_run = (
        col("window_end_ms") - lag("window_end_ms").over(key_window)
        <= policy.cap_window_ms
    )

    def get_run_start_value(sql_expr: str) -> Column:
        return last(expr(f"if(_continues, NULL, {sql_expr})"), ignorenulls=True).over(
            cumulative_window
        )

    return writes.withColumns(
        {"_continues": continues_run, "_total": F.sum("added").over(cumulative_window)}
    ).select(
        *writes.columns,
        get_run_start_value("window_end_ms").alias("run"),
        (col("_total") - get_run_start_value("_total - added")).alias("counter"),
    )


def get_latest_counters(
    writes: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest counter value and expiry for each user and campaign."""
    return (
        compute_running_counters(writes, policy)
        .groupBy(*USER_CAMPAIGN_KEYS)
        .agg(
            max_by("counter", "window_end_ms").alias("counter"),
            policy.expiry(F.max("window_end_ms")).alias("expires_ms"),
        )
    )


def get_live_counters(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the counters that have not expired as of the latest impression in the log."""
    counters = get_latest_counters(
        build_counter_writes(assign_windows(impressions, policy)), policy
    )
    return counters.filter(
        col("expires_ms") >= impressions.agg(F.max("ts_millis")).scalar()
    )


def build_rolling_timeline(
    writes: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a timeline of counter values, each valid from its write until the next write or its expiry."""
    window_end = col("window_end_ms")
    next_window_end = lead(window_end).over(
        Window.partitionBy(*USER_CAMPAIGN_KEYS).orderBy(window_end)
    )
    return compute_running_counters(writes, policy).select(
        *USER_CAMPAIGN_KEYS,
        policy.visible_from(window_end).alias("valid_from_ms"),
        least(
            policy.visible_from(next_window_end), policy.expiry(window_end) + 1
        ).alias("valid_to_ms"),
        "added",
        "counter",
    )


def build_sliding_timeline(
    writes: DataFrame,
    keys: Sequence[str],
    span_ms: int,
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a timeline of positive sliding sums over visible writes whose window ended less than ``span_ms`` ago."""
    window_end = col("window_end_ms")
    added = col("added")
    visible_from = policy.visible_from(window_end)
    deltas = array(
        struct(visible_from.alias("valid_from_ms"), added.alias("change")),
        struct(
            greatest(visible_from, window_end + span_ms).alias("valid_from_ms"),
            (-added).alias("change"),
        ),
    )
    key_window = Window.partitionBy(*keys).orderBy("valid_from_ms")
    return (
        writes.select(*keys, inline(deltas))
        .select(
            *keys,
            "valid_from_ms",
            lead("valid_from_ms").over(key_window).alias("valid_to_ms"),
            F.sum("change").over(key_window).alias("counter"),
        )
        .filter("counter > 0 AND valid_from_ms < valid_to_ms")
    )


def aggregate_counter_update(condition: Column) -> Column:
    """Aggregate a key's ``compute_running_counters`` rows, up to the last matching ``condition``, into one update."""
    window_end = when(condition, col("window_end_ms"))
    return struct(
        F.min(window_end).alias("first_end"),
        F.max(window_end).alias("last_end"),
        max_by("counter", window_end).alias("counter"),
        (max_by("run", window_end) == F.min(window_end)).alias("unbroken"),
    )


def apply_counter_update(
    stored: Column, update: Column, policy: StatePolicy = DEFAULT_POLICY
) -> Column:
    """Apply an update to a stored (counter, expires_ms) struct. A counter with a null expiry never expires."""
    was_live = coalesce(
        stored["expires_ms"] >= policy.visible_from(update["first_end"]), lit(True)
    )
    base_count = coalesce(
        when(was_live & update["unbroken"], stored["counter"]), lit(0)
    )
    updated = struct(
        (base_count + update["counter"]).alias("counter"),
        policy.expiry(update["last_end"]).alias("expires_ms"),
    )
    return when(update["last_end"].isNull(), stored).otherwise(updated)


def merge_counters(
    stored: DataFrame,
    writes: DataFrame,
    keys: Sequence[str],
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert writes in time order into stored counters, which have counter, expires_ms and action columns.

    ``action`` is 'inserted' for a new key and changes from 'kept' to 'updated' on the first write.
    """
    updates = (
        compute_running_counters(writes, policy, keys)
        .groupBy(*keys)
        .agg(aggregate_counter_update(lit(True)).alias("update"))
    )
    merged = apply_counter_update(
        struct("counter", "expires_ms"), col("update"), policy
    )
    action = expr(
        "if(action = 'kept' AND update IS NOT NULL, 'updated', coalesce(action, 'inserted')) AS action"
    )
    return (
        stored.join(updates, list(keys), "full")
        .select(*keys, merged.alias("merged"), action)
        .select(*keys, "merged.*", "action")
    )
