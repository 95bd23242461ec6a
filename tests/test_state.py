"""Tests for frequency counter and win history boundary conditions, and their state tables."""

import pytest

from bidloom import batch
from bidloom.functions.clock import DAY_MS, HOUR_MS
from bidloom.jobs import state
from bidloom.policy import StatePolicy
from bidloom.sources.outputs import SnapshotTable
from tests.builders import make_impression, inventory, table, write_tables
from tests.comparison import read_latest_commit, collect_rows


def wins(*member_scores):
    return [
        {"member": member, "score": float(score)} for member, score in member_scores
    ]


def test_windows_are_start_inclusive_and_end_exclusive(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        impressions=[
            make_impression(*row) for row in enumerate([-1, 0, 9_999, 10_000])
        ],
    )
    assert collect_rows(
        state.window_counts(spark, data_dir), "window_end_ms", "impressions"
    ) == [(0, 1), (10_000, 2), (20_000, 1)]


def test_counter_resets_after_gap_longer_than_one_day(spark, tmp_path):
    timestamps = [0, 23 * HOUR_MS, 47 * HOUR_MS, 71 * HOUR_MS + 10_000]
    data_dir = write_tables(
        tmp_path, impressions=[make_impression(*row) for row in enumerate(timestamps)]
    )
    assert [
        row[1]
        for row in collect_rows(
            state.counter_timeline(spark, data_dir), "valid_from_ms", "counter"
        )
    ] == [1, 2, 3, 1]


def test_cap_overshoot_handles_visibility_delay_longer_than_window(spark, tmp_path):
    impressions = [
        make_impression(*row) for row in enumerate([0, 34_999, 35_000, 64_999, 65_000])
    ]
    data_dir = write_tables(
        tmp_path, **inventory(("c", "X", "1", 1)), impressions=impressions
    )
    overshoot_df = state.cap_overshoot(spark, data_dir, StatePolicy(disorder_ms=25_000))
    assert collect_rows(overshoot_df, "run_position", "visible_count") == [
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 3),
    ]


def test_state_policy_rejects_invalid_durations():
    with pytest.raises(ValueError):
        StatePolicy(window_ms=0)
    with pytest.raises(ValueError):
        StatePolicy(lateness_ms=-1)


def test_state_rebuild_overwrites_state_entries(spark, tmp_path, out):
    impressions = [
        make_impression(1, 0, category="old"),
        make_impression(2, HOUR_MS, category="new"),
        make_impression(3, -DAY_MS, "idle"),
    ]
    data_dir = write_tables(tmp_path, impressions=impressions)
    for _ in range(2):
        state.state_rebuild(spark, data_dir, out)
    assert collect_rows(read_latest_commit(spark, f"{out}/state_entries")) == [
        ("freq:u:c", "2", HOUR_MS + DAY_MS + 12_000, None),
        ("winhistory:idle", None, None, [("c:X", 10_000.0 - DAY_MS)]),
        ("winhistory:u", None, None, [("c:new", HOUR_MS + 10_000.0)]),
    ]


def test_update_counters_is_exactly_once_across_reruns_and_failures(
    spark, out, monkeypatch
):
    entries_df = table(
        spark,
        "state_entries",
        [("freq:u:c", "5", 12_000), ("freq:expired:c", "5", 11_999)],
    )
    first_batch = [make_impression(1, 0), make_impression(2, 0, user="expired")]

    def merge_impressions(*impressions):
        merged_df = batch.update_counters(
            entries_df, table(spark, "impressions", impressions), out
        )
        return collect_rows(merged_df, "store_key", "counter", "action")

    def fail_write(*args):
        raise InterruptedError

    assert (
        merge_impressions(*first_batch)
        == merge_impressions(*first_batch)
        == [("freq:expired:c", 1, "updated"), ("freq:u:c", 6, "updated")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "write", fail_write)
        merge_impressions(make_impression(3, 10_000))
    assert collect_rows(
        SnapshotTable(spark, f"{out}/counters", batch.COUNTERS_SCHEMA).read(), "counter"
    ) == [(1,), (6,)]
    assert merge_impressions(
        *first_batch, make_impression(3, 10_000), make_impression(4, 20_000)
    )[1] == ("freq:u:c", 8, "updated")


def test_win_history_merge_is_idempotent(spark, tmp_path, out):
    stored_wins = wins(("old:A", 10_000), ("kept:B", 10_001))
    entries = [
        (f"winhistory:{user}", None, None, stored_wins) for user in ("u", "idle")
    ]
    data_dir = write_tables(
        tmp_path, state_entries=entries, impressions=[make_impression(1, HOUR_MS)]
    )
    expected = [("idle", "kept:B"), ("idle", "old:A"), ("u", "c:X"), ("u", "kept:B")]
    for _ in range(2):
        assert (
            collect_rows(
                state.win_history_merge(spark, data_dir, out), "user_id", "member"
            )
            == expected
        )


def test_state_dump_import_quarantines_malformed_entries(spark, tmp_path, out):
    entries = [
        ("freq:a:b:c", "+7", 5),
        ("freq:a:word", "many"),
        ("freq:alone", "1"),
        ("FREQ:a:b", "1"),
        ("winhistory:a:b", None, None, wins(("c:X:1", 0), ("plain", 1), ("c:Y", -1))),
        ("winhistory:none",),
    ]
    state.state_dump_import(spark, write_tables(tmp_path, state_entries=entries), out)
    assert collect_rows(read_latest_commit(spark, f"{out}/counters")) == [
        ("a:b", "c", 7, 5)
    ]
    assert collect_rows(read_latest_commit(spark, f"{out}/win_history")) == [
        ("a:b", "c", "X:1", 0.0)
    ]
    assert collect_rows(
        read_latest_commit(spark, f"{out}/skipped_entries"), "reason", "store_key"
    ) == [
        ("bad_counter", "freq:a:word"),
        ("negative_score", "winhistory:a:b"),
        ("no_campaign", "freq:alone"),
        ("no_category", "winhistory:a:b"),
        ("no_members", "winhistory:none"),
        ("unknown_key", "FREQ:a:b"),
    ]


def test_expiry_sweep_deletes_and_reports_expired_state(spark, tmp_path, out):
    entries = [
        ("freq:u:expired", "1", HOUR_MS - 1),
        ("freq:u:alive", "1", HOUR_MS),
        ("winhistory:u", None, None, wins(("old:A", 0), ("new:B", 1))),
        ("winhistory:idle", None, None, wins(("old:A", 0))),
    ]
    remaining_df = state.state_expiry_sweep(
        spark, write_tables(tmp_path, state_entries=entries), out, now_ms=HOUR_MS
    )
    assert collect_rows(remaining_df, "store_key", "members") == [
        ("freq:u:alive", None),
        ("winhistory:u", [("new:B", 1.0)]),
    ]
    assert collect_rows(read_latest_commit(spark, f"{out}/sweep_report")) == [(2, 2)]
