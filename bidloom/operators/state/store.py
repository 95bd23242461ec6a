"""Conversions between typed state and key-value store entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    inline_outer,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from bidloom.functions import store_keys
from bidloom.functions.numbers import parse_counter
from bidloom.functions.store_keys import COUNTER_PREFIX, HISTORY_PREFIX
from bidloom.operators.state.counters import (
    build_counter_writes,
    assign_windows,
    get_live_counters,
    merge_counters,
)
from bidloom.operators.state.history import (
    MEMBER_KEYS,
    merge_history,
    build_trimmed_history,
)
from bidloom.operators.state.user_state import UserState
from bidloom.policy import DEFAULT_POLICY, StatePolicy

# Lookups treat a counter that overflows 32 bits as missing, which would bypass the frequency cap.
_MAX_STORED_COUNTER = (1 << 31) - 1


def extract_counters(entries: DataFrame) -> DataFrame:
    """Return the parseable counters as (store_key, counter, expires_ms) rows."""
    return (
        entries.filter(col("store_key").startswith(COUNTER_PREFIX))
        .select(
            "store_key",
            parse_counter(col("counter_text")).alias("counter"),
            "expires_ms",
        )
        .filter("counter IS NOT NULL")
    )


def extract_history_members(entries: DataFrame) -> DataFrame:
    """Return all history members, including malformed ones, as (user_id, member, score) rows."""
    key = col("store_key")
    return entries.filter(key.startswith(HISTORY_PREFIX)).select(
        store_keys.strip_prefix(key, HISTORY_PREFIX).alias("user_id"), inline("members")
    )


def _sort_by_score(members: Column) -> Column:
    """Sort an array of members by ascending score, then by name."""
    return sort_array(
        transform(members, lambda member: struct(member["score"], member.alias("won")))
    )["won"]


def get_members_by_score(
    entries: DataFrame, min_score: float = 0.0, max_score: float = float("inf")
) -> DataFrame:
    """Return each user's history members in the inclusive score range, numbered by ``position`` from the oldest."""
    key = col("store_key")
    sorted_members = _sort_by_score(
        F.filter(
            "members", lambda member: member["score"].between(min_score, max_score)
        )
    )
    return (
        entries.filter(key.startswith(HISTORY_PREFIX))
        .select(
            store_keys.strip_prefix(key, HISTORY_PREFIX).alias("user_id"),
            posexplode(sorted_members).alias("at", "won"),
        )
        .selectExpr("user_id", "at + 1 AS position", "won.*")
    )


def entries_to_user_state(entries: DataFrame) -> UserState:
    """Convert store entries to the user state that lookups would return.

    Lookups build keys and never parse them. Since IDs may contain colons, a counter is listed under
    every (user, campaign) pair that maps to its key.
    """
    key_parts = split(store_keys.strip_prefix(col("store_key"), COUNTER_PREFIX), ":")
    counters = (
        extract_counters(entries)
        .select(key_parts.alias("parts"), "counter")
        .selectExpr("*", "posexplode(parts) AS (cut, part)")
        .filter("cut > 0")
        .selectExpr(
            "array_join(slice(parts, 1, cut), ':') AS user_id",
            "array_join(slice(parts, cut + 1, size(parts)), ':') AS campaign_id",
            "counter",
        )
    )
    _, category = store_keys.split_at_first_colon(col("member"))
    wins = extract_history_members(entries).filter(
        "score >= 0 AND contains(member, ':')"
    )
    return UserState(counters, wins.select("user_id", category.alias("category")))


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Return one typed row per counter, history member or other entry; ``reason`` explains why a row is invalid."""
    key = col("store_key")
    key_suffix = store_keys.strip_prefix(key, COUNTER_PREFIX)
    user_id, campaign_id = store_keys.split_at_last_colon(key_suffix)
    counter = parse_counter(col("counter_text"))
    counter_error = (
        when(~key.startswith(COUNTER_PREFIX), "unknown_key")
        .when(~key_suffix.contains(":"), "no_campaign")
        .when(counter.isNull(), "bad_counter")
    )
    counters = entries.filter(~key.startswith(HISTORY_PREFIX)).select(
        key,
        lit("").alias("member"),
        lit("counter").alias("kind"),
        user_id.alias("user_id"),
        campaign_id.alias("campaign_id"),
        lit(None).cast("string").alias("category"),
        counter.alias("counter"),
        "expires_ms",
        lit(None).cast("double").alias("score"),
        "counter_text",
        counter_error.alias("reason"),
    )
    member_campaign_id, category = store_keys.split_at_first_colon(col("member"))
    member_error_sql = """
        CASE WHEN member IS NULL THEN 'no_members' WHEN NOT contains(member, ':') THEN 'no_category'
             WHEN score < 0 THEN 'negative_score' END AS reason
    """
    members = (
        entries.filter(key.startswith(HISTORY_PREFIX))
        .select(key, inline_outer("members"))
        .select(
            "*",
            lit("history").alias("kind"),
            store_keys.strip_prefix(key, HISTORY_PREFIX).alias("user_id"),
            member_campaign_id.alias("campaign_id"),
            category.alias("category"),
            expr(member_error_sql),
        )
    )
    return counters.unionByName(members, allowMissingColumns=True)


def rebuild_state(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rebuild live counters and trimmed histories from the full log, in the ``build_keyed_state`` schema."""
    return build_keyed_state(
        get_live_counters(impressions, policy),
        build_trimmed_history(assign_windows(impressions, policy), policy),
    )


def build_keyed_state(counters: DataFrame, history: DataFrame) -> DataFrame:
    """Union typed counters and history members, adding their store keys and a ``kind`` discriminator."""
    counters = counters.withColumns(
        {
            "kind": lit("counter"),
            "category": lit(""),
            "store_key": store_keys.counter_key("user_id", "campaign_id"),
        }
    )
    history = history.withColumns(
        {"kind": lit("history"), "store_key": store_keys.history_key("user_id")}
    )
    return counters.unionByName(history, allowMissingColumns=True).select(
        "kind", *MEMBER_KEYS, "store_key", "counter", "expires_ms", "score_ms"
    )


def keyed_state_to_entries(state: DataFrame) -> DataFrame:
    """Convert ``build_keyed_state`` rows to store entries. User-campaign pairs whose keys collide share a counter."""
    member = struct(
        store_keys.history_member("campaign_id", "category").alias("member"),
        col("score_ms").cast("double").alias("score"),
    )
    members = _sort_by_score(collect_list(when(col("kind") == "history", member)))
    counter = least(F.sum("counter"), lit(_MAX_STORED_COUNTER)).cast("string")
    is_counter = col("kind") == "counter"
    return (
        state.groupBy("store_key", "kind")
        .agg(
            when(is_counter, counter).alias("counter_text"),
            F.max("expires_ms").alias("expires_ms"),
            when(~is_counter, members).alias("members"),
        )
        .drop("kind")
    )


def build_entries(counters: DataFrame, members: DataFrame) -> DataFrame:
    """Build store entries; the inverse of ``extract_counters`` and ``extract_history_members``."""
    history_entries = members.groupBy(
        store_keys.history_key("user_id").alias("store_key")
    ).agg(_sort_by_score(collect_list(struct("member", "score"))).alias("members"))
    counter_entries = counters.selectExpr(
        "store_key", "string(counter) AS counter_text", "expires_ms"
    )
    return counter_entries.unionByName(history_entries, allowMissingColumns=True)


def filter_unexpired(entries: DataFrame, now_ms: Column | int) -> DataFrame:
    """Drop expired entries, since readers treat every entry as live. A null expiry or ``now_ms`` keeps the entry."""
    return entries.filter(coalesce(col("expires_ms") >= now_ms, lit(True)))


def apply_impressions(
    entries: DataFrame, impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply impressions and return the full store as of the latest one. Entries without writes keep their values."""
    wins = assign_windows(impressions, policy).withColumn(
        "store_key", store_keys.counter_key("user_id", "campaign_id")
    )
    stored = extract_counters(entries).withColumn("action", lit("kept"))
    counters = merge_counters(
        stored, build_counter_writes(wins, ["store_key"]), ["store_key"], policy
    )
    affected_members = extract_history_members(entries).join(
        impressions.select("user_id").distinct(), "user_id", "left_semi"
    )
    upserts = build_entries(
        counters.filter("action <> 'kept'"),
        merge_history(affected_members, wins, policy),
    )
    new_entries = upserts.select(
        "store_key", struct("counter_text", "expires_ms", "members").alias("new")
    )
    sorted_members = _sort_by_score(col("members")).alias("members")
    old_entries = entries.select(
        "store_key", struct("counter_text", "expires_ms", sorted_members).alias("old")
    )
    merged = new_entries.join(old_entries, "store_key", "full").selectExpr(
        "store_key", "coalesce(new, old) AS entry"
    )
    return filter_unexpired(
        merged.select("store_key", "entry.*"),
        impressions.agg(F.max("ts_millis")).scalar(),
    )


def mark_expired(
    entries: DataFrame, now_ms: int, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Remove expired wins, sort members by score, and add a ``deleted`` flag and a ``members_deleted`` count."""
    is_history = col("store_key").startswith(HISTORY_PREFIX)
    retained_members = F.filter(
        "members",
        lambda member: ~is_history | (member["score"] > now_ms - policy.history_ms),
    )
    retained_count = expr("coalesce(array_size(fresh), 0)")
    is_deleted = coalesce(col("expires_ms") < now_ms, lit(False)) | (
        is_history & (retained_count == 0)
    )
    removed_count = expr("coalesce(array_size(members), 0)") - when(
        is_deleted, 0
    ).otherwise(retained_count)
    return entries.withColumn("fresh", retained_members).select(
        "store_key",
        "counter_text",
        "expires_ms",
        _sort_by_score(col("fresh")).alias("members"),
        is_deleted.alias("deleted"),
        removed_count.alias("members_deleted"),
    )
