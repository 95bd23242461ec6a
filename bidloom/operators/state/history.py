"""Win histories, which provide a user's recent categories for competitive separation.

A history is trimmed on write, not on read, so an inactive user retains their last hour of wins
indefinitely. All functions take wins with a ``window_end_ms`` column; duplicate wins have no effect.

Wins are pre-aggregated to one row per member before any per-user processing, so the rows per user at
that stage are bounded by the number of (campaign, category) pairs in the inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lead,
    lit,
    sequence,
    size,
)

from bidloom.functions.clock import floor_to, period_number
from bidloom.functions.store_keys import history_member
from bidloom.operators.state.counters import build_sliding_timeline
from bidloom.plans.intervals import merge_contiguous_intervals
from bidloom.policy import DEFAULT_POLICY, StatePolicy

MEMBER_KEYS = ("user_id", "campaign_id", "category")

# Timeline block size in history windows, large enough that few wins are replicated to a second block.
HISTORIES_PER_BLOCK = 6


def build_trimmed_history(
    wins: DataFrame,
    policy: StatePolicy = DEFAULT_POLICY,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the latest window end (``score_ms``) of each member retained after the user's last write.

    Wins are upserted into ``stored``, which has the output schema. Users without wins keep all their stored rows.
    """
    members = wins.selectExpr(
        *MEMBER_KEYS, "window_end_ms AS score_ms", "window_end_ms AS written"
    )
    if stored is not None:
        members = members.unionByName(stored, allowMissingColumns=True)
    return (
        members.groupBy(*MEMBER_KEYS)
        .agg(F.max("score_ms").alias("score_ms"), F.max("written").alias("written"))
        .withColumn("written", F.max("written").over(Window.partitionBy("user_id")))
        .filter(f"written IS NULL OR score_ms > written - {policy.history_ms}")
        .drop("written")
    )


def _build_presence_intervals(wins: DataFrame, history_ms: int) -> DataFrame:
    """Return the intervals during which each member is in the history, one per member and ``history_ms`` period.

    An interval runs from the period's first win (``since``) to the expiry of its last win (``until``).
    """
    window_end = col("window_end_ms")
    return (
        wins.filter(window_end.isNotNull())
        .groupBy(*MEMBER_KEYS, floor_to(window_end, history_ms))
        .agg(
            F.min(window_end).alias("since"),
            (F.max(window_end) + history_ms).alias("until"),
        )
        .select(*MEMBER_KEYS, "since", "until")
    )


def build_category_timeline(
    wins: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each user's recent categories after each write, valid until the next write.

    Each write is compared with the merged presence intervals in its time block, not with every win of the past hour.
    A block holds at most one write per window and a few intervals per campaign and category.
    """
    next_write = lead("written").over(Window.partitionBy("user_id").orderBy("written"))
    writes = (
        wins.selectExpr("user_id", "window_end_ms AS written")
        .distinct()
        .withColumn("rewritten", next_write)
    )
    block_ms = HISTORIES_PER_BLOCK * policy.history_ms
    first_block, last_block = (
        period_number(coalesce("written", bound), block_ms)
        for bound in ("since", "until")
    )
    by_block = (
        writes.unionByName(
            _build_presence_intervals(wins, policy.history_ms), allowMissingColumns=True
        )
        .withColumn("block", explode_outer(sequence(first_block, last_block)))
        .repartition("user_id", "block")
    )
    return (
        merge_contiguous_intervals(
            by_block, ["user_id", "block", "campaign_id", "category"], "since", "until"
        )
        .groupBy("user_id", "block")
        .agg(
            expr(
                "collect_list(struct(written, rewritten)) FILTER (WHERE since IS NULL) AS writes"
            ),
            expr(
                "collect_list(struct(category, since, until)) FILTER (WHERE since IS NOT NULL) AS members"
            ),
        )
        .selectExpr("user_id", "members", "inline(writes)")
        .selectExpr(
            "*",
            "filter(members, member -> member.since <= written AND written < member.until) AS present",
        )
        .select(
            "user_id",
            policy.visible_from(col("written")).alias("valid_from_ms"),
            policy.visible_from(col("rewritten")).alias("valid_to_ms"),
            expr("sort_array(array_distinct(present.category)) AS recent_categories"),
            size("present").alias("history_size"),
        )
    )


def build_sliding_category_timeline(
    wins: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a timeline of recent categories in which wins expire over time, whether or not the user wins again."""
    keys = ("user_id", "category")
    writes = wins.select(*keys, "window_end_ms", lit(1).alias("added")).distinct()
    timeline = build_sliding_timeline(writes, keys, policy.history_ms, policy)
    return timeline.withColumn("recent_categories", array("category"))


def merge_history(
    stored: DataFrame, wins: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert wins into stored (user_id, member, score) rows and trim the histories of the updated users."""
    updates = wins.select(
        "user_id",
        history_member("campaign_id", "category").alias("member"),
        col("window_end_ms").alias("written"),
    )
    user_window = Window.partitionBy("user_id")
    return (
        stored.select("user_id", "member", "score")
        .unionByName(updates, allowMissingColumns=True)
        .groupBy("user_id", "member")
        .agg(
            F.max("written").alias("written"),
            expr("coalesce(double(max(written)), max(score)) AS score"),
        )
        .withColumn("cutoff", F.max("written").over(user_window) - policy.history_ms)
        .filter("cutoff IS NULL OR score > cutoff")
        .select(
            "user_id",
            "member",
            "score",
            count("*").over(user_window).alias("history_size"),
        )
    )
