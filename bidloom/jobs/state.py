"""Jobs that build, maintain and audit frequency counters and win histories."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom import batch
from bidloom.jobs.common import resolve_output_dir
from bidloom.operators.state import audits, counters, history, lateness, store
from bidloom.plans.concurrency import run_concurrently
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources.inputs import read_table, read_tables
from bidloom.sources.outputs import publish
from bidloom.sources.scratch import materialize
from bidloom.streaming.aggregator import ImpressionAggregator

# 2025-03-03 00:30 UTC.
DEFAULT_SWEEP_MS = 1_740_961_800_000


def window_counts(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the logged impressions per user, campaign and ten-second window.

    Unlike the streaming job, this includes all late-arriving impressions.
    """
    return counters.count_by_window(read_table(spark, data_dir, "impressions"), policy)


def counter_timeline(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """List every historical value of each rolling counter with its validity interval."""
    windowed = counters.assign_windows(
        read_table(spark, data_dir, "impressions"), policy
    )
    return counters.build_rolling_timeline(
        counters.build_counter_writes(windowed), policy
    )


def recent_category_timeline(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """List each user's blocked categories after every write, with their validity interval."""
    return history.build_category_timeline(
        counters.assign_windows(read_table(spark, data_dir, "impressions"), policy),
        policy,
    )


def state_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Rebuild the entire state store from the impression log, e.g. after data loss or corruption.

    Overwrites ``state_entries`` and returns the same counters and wins as typed rows.
    """
    state = materialize(
        store.rebuild_state(read_table(spark, data_dir, "impressions"), policy), "state"
    )
    publish(
        store.keyed_state_to_entries(state),
        f"{resolve_output_dir(spark, output_dir)}/state_entries",
    )
    return state


def state_dump_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a state store dump into the typed tables ``counters`` and ``win_history``.

    Records that lookups cannot use are written to ``skipped_entries`` with the reason.
    """
    output_root = resolve_output_dir(spark, output_dir)
    flattened = store.flatten_entries(read_table(spark, data_dir, "state_entries"))
    valid = flattened.filter("reason IS NULL").drop("counter_text", "reason")
    skipped = flattened.filter("reason IS NOT NULL").select(
        "store_key", "counter_text", "member", "score", "reason"
    )
    tables = {
        "counters": valid.filter("kind = 'counter'").select(
            *counters.USER_CAMPAIGN_KEYS, "counter", "expires_ms"
        ),
        "win_history": valid.filter("kind = 'history'").select(
            *history.MEMBER_KEYS, "score"
        ),
        "skipped_entries": skipped,
    }
    run_concurrently(
        spark,
        *(partial(publish, df, f"{output_root}/{name}") for name, df in tables.items()),
    )
    return valid


def frequency_counter_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge the impression log into the stored counters, and write the result to ``counters``.

    A counter that expired before a write is reset. Previously merged impressions are skipped, so
    overlapping logs are safe to process.
    """
    tables = read_tables(spark, data_dir, "state_entries", "impressions")
    return batch.update_counters(*tables, resolve_output_dir(spark, output_dir), policy)


def win_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge the impression log into the stored win histories, and write the result to ``win_history``.

    As in the state store, a history is trimmed to its last hour only if the user has new impressions.
    """
    tables = read_tables(spark, data_dir, "state_entries", "impressions")
    return batch.update_history(*tables, resolve_output_dir(spark, output_dir), policy)


def state_store_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StatePolicy = DEFAULT_POLICY,
    aggregator_dir: str | None = None,
    merge_dir: str | None = None,
) -> DataFrame:
    """Publish the updated state as ``state_entries``, for auction jobs to read through ``state_dir``.

    By default, the logged impressions are applied to the stored entries. To reuse the output of
    ``impression_aggregator`` or the two merge jobs instead, pass ``aggregator_dir`` or ``merge_dir``.
    Counters that have expired as of the latest impression are excluded.
    """
    entries, impressions = read_tables(spark, data_dir, "state_entries", "impressions")
    if aggregator_dir or merge_dir:
        now_ms = impressions.agg(F.max("ts_millis")).first()[0] or 0
        if aggregator_dir:
            exported = ImpressionAggregator(
                spark, aggregator_dir, policy
            ).state_entries(now_ms)
        else:
            exported = batch.read_merged_entries(spark, merge_dir, now_ms)
    else:
        exported = store.apply_impressions(entries, impressions, policy)
    table = batch.get_state_table(spark, resolve_output_dir(spark, output_dir))
    return table.read_commits([table.write(exported)])


def win_history_range(
    spark: SparkSession, data_dir: str, since_ms: int = 0
) -> DataFrame:
    """Return each user's stored wins from ``since_ms`` onwards, oldest first.

    These wins determine which categories are blocked for the user.
    """
    return store.get_members_by_score(
        read_table(spark, data_dir, "state_entries"), since_ms
    )


def state_expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now_ms: int = DEFAULT_SWEEP_MS,
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Remove state that has expired as of ``now_ms``, and write the rest to ``state_entries``.

    Histories are otherwise trimmed only on a new win, so this sweep is needed to evict inactive users' state.
    Deletion counts are written to ``sweep_report``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    entries = read_table(spark, data_dir, "state_entries")
    marked = store.mark_expired(entries, now_ms, policy)
    report = marked.selectExpr(
        "count_if(deleted) AS entries_deleted",
        "coalesce(sum(members_deleted), 0) AS members_deleted",
    )
    active_entries, _ = run_concurrently(
        spark,
        lambda: publish(
            marked.filter("NOT deleted").select(*entries.columns),
            f"{output_root}/state_entries",
        ),
        lambda: publish(report, f"{output_root}/sweep_report"),
    )
    return active_entries


def live_counters_hourly(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the counters, users and histories in the state store at each hour boundary."""
    return audits.compute_state_size_by_hour(
        read_table(spark, data_dir, "impressions"), policy
    )


def cap_utilization(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the share of each campaign's tracked users who have reached its frequency cap.

    A high share means that delivery is limited by the cap rather than the bid.
    """
    return audits.compute_cap_usage(
        *read_tables(spark, data_dir, "impressions", "campaigns"), policy
    )


def cap_overshoot(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the impressions that exceeded a campaign's per-user frequency cap, with the cause of each.

    'lag' is the expected delay from windowed counting; 'not_enforced' indicates an outage or a fault.
    """
    tables = read_tables(spark, data_dir, "impressions", "campaigns")
    return audits.find_over_cap_impressions(*tables, policy)


def separation_violations(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count impressions served within an hour of a previous one in the same category, per day and category.

    Violations that occurred before the earlier impression was visible, and those from a competing advertiser,
    are counted separately.
    """
    return audits.count_category_repeats(
        *read_tables(spark, data_dir, "impressions", "campaigns"), policy
    )


def impression_lateness_audit(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the windows that received late impressions, with the number that were still accepted."""
    return lateness.find_late_windows(
        read_table(spark, data_dir, "impressions"), policy
    )


def lateness_allowance_sweep(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the impressions the aggregator would drop, and the users affected, at six allowed-lateness settings.

    Use this to tune allowed lateness: a higher value drops less data but keeps windows open longer.
    """
    return lateness.count_drops_by_allowed_lateness(
        read_table(spark, data_dir, "impressions"), policy=policy
    )


def counter_freshness(
    spark: SparkSession, data_dir: str, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report per hour how many impressions reached their counter within twelve seconds, and the lag of the rest.

    A window closes only when later events arrive, so counters lag most when traffic is low.
    """
    return lateness.compute_freshness_by_hour(
        read_table(spark, data_dir, "impressions"), policy
    )
