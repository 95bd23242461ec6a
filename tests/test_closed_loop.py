"""Tests for feeding wins back into later auctions via batch replay, a single stream and two coupled streams."""

import pytest

from bidloom.functions.clock import DAY_MS, HOUR_MS
from bidloom.jobs import replays, streams
from bidloom.jobs.common import read_inventory, read_slots
from bidloom.operators.auction import closed_loop
from bidloom.policy import StatePolicy
from bidloom.settings import HOT_KEY_ROWS, MICRO_BATCH_BYTES
from bidloom.sources.inputs import read_table, stream_table
from bidloom.streaming.feedback_loop import FeedbackLoop
from bidloom.streaming.subscription import wait_for_notifications
from tests import brute_force
from tests.builders import inventory, make_request, read_stored_rows, write_tables
from tests.comparison import read_latest_commit, run_query, collect_rows

TWO_CAMPAIGNS = inventory(("first", "A", "5", 2), ("second", "B", "3", 9))


def expected_results(data_dir, *policy):
    return brute_force.simulate_closed_loop(
        run_query(data_dir, "FROM ${slots}"),
        run_query(data_dir, "FROM ${offers}"),
        *policy,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_replay_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_rows(
        replays.closed_loop_replay(spark, data_dir)
    ) == expected_results(data_dir)


def test_multi_pass_hot_key_replay_matches_brute_force_with_custom_policy(
    spark, awkward_dir, as_if_huge
):
    policy = StatePolicy(
        window_ms=3_000, disorder_ms=4_000, cap_window_ms=HOUR_MS, history_ms=9_000
    )
    assert collect_rows(
        replays.closed_loop_replay(spark, awkward_dir, policy=policy)
    ) == expected_results(awkward_dir, policy)


def test_replay_handles_hot_key_request_bursts(spark, tmp_path, configure):
    configure(HOT_KEY_ROWS.key, 4)
    burst_requests = [make_request(i, i // 20 * 20_000) for i in range(100)]
    data_dir = write_tables(
        tmp_path,
        **TWO_CAMPAIGNS,
        bid_requests=[*burst_requests, make_request(100, 5, user="light")],
    )
    assert collect_rows(
        replays.closed_loop_replay(spark, data_dir)
    ) == expected_results(data_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_key_rows", [7, 1_000])
def test_tie_breaking_does_not_hash_every_candidate(
    spark, tmp_path, configure, monkeypatch, hot_key_rows
):
    configure(HOT_KEY_ROWS.key, hot_key_rows)
    tied_inventory = inventory(
        *((f"cé{i}", f"K{i % 9}", str(1 + i % 2), 2) for i in range(24))
    )
    requests = [
        make_request(i, i * 400_000, user=f"u{i % 3}", bcat=[f"K{i % 9}"])
        for i in range(45)
    ]
    data_dir = write_tables(tmp_path, **tied_inventory, bid_requests=requests)
    plans = {}

    def materialize_spy(df, label="rows", materialize=closed_loop.materialize):
        plans[label] = get_executed_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(closed_loop, "materialize", materialize_spy)
    assert collect_rows(
        streams.live_feedback_loop(spark, data_dir, batches=1)
    ) == expected_results(data_dir)
    post_sort_plan = plans["restrictions"].partition("Sort [")[0]
    assert "BroadcastHashJoin [width" in post_sort_plan
    assert "md5" not in post_sort_plan


def test_slots_are_not_reshuffled_after_restrictions_are_added(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = write_tables(
        tmp_path,
        **TWO_CAMPAIGNS,
        bid_requests=[make_request(1, 0), make_request(2, 60_000)],
    )
    result_df = closed_loop.ClosedLoopAuction(
        read_inventory(spark, data_dir).offers()
    ).run(read_slots(spark, data_dir))
    assert collect_rows(result_df, "record_id", "winner_campaign_id") == [
        (1, "first"),
        (2, "second"),
    ]
    assert "hashpartitioning(record_id" not in get_executed_plan(result_df)


def test_wins_apply_after_visibility_delay_and_counters_expire(spark, tmp_path, out):
    cases = [
        (0, "first"),
        (1, "first"),
        (11_999, "first"),
        (12_000, "second"),
        (2 * HOUR_MS, None),
    ]
    requests = [make_request(i, ts_millis) for i, (ts_millis, _) in enumerate(cases)]
    requests.append(make_request(5, 3 * HOUR_MS, enrich_ok=False, bcat=["A"]))
    requests += [make_request(6, DAY_MS + 22_000), make_request(7, DAY_MS + 22_001)]
    data_dir = write_tables(tmp_path, **TWO_CAMPAIGNS, bid_requests=requests)

    actual = collect_rows(
        replays.closed_loop_replay(spark, data_dir, out),
        "record_id",
        "winner_campaign_id",
    )

    assert [winner for _, winner in actual] == [
        *(winner for _, winner in cases),
        "second",
        None,
        "first",
    ]
    assert collect_rows(
        read_latest_commit(spark, f"{out}/counters"), "campaign_id", "counter"
    ) == [("first", 1), ("second", 2)]
    assert collect_rows(read_latest_commit(spark, f"{out}/win_history")) == [
        ("u", "first", "A", DAY_MS + 30_000)
    ]
    assert read_latest_commit(spark, f"{out}/impressions").count() == 6


def test_zero_cap_campaign_does_not_affect_state_when_lookup_fails(spark, tmp_path):
    tables = inventory(
        ("never", "A", "9", 0), ("first", "B", "5", 1), ("second", "A", "3", 1)
    )
    data_dir = write_tables(
        tmp_path,
        **tables,
        bid_requests=[make_request(1, 0, enrich_ok=False), make_request(2, 60_000)],
    )
    actual = collect_rows(
        replays.closed_loop_replay(spark, data_dir), "record_id", "winner_campaign_id"
    )
    assert actual == [(1, "first"), (2, "second")]


def test_stream_fills_match_replay_across_micro_batch_boundaries(spark, awkward_dir):
    expected_fills = [
        (row[0], row[2], *row[7:10], row[4])
        for row in expected_results(awkward_dir)
        if row[5] == "FILLED"
    ]
    streamed_df = streams.stream_closed_loop(spark, awkward_dir, batches=5)
    assert collect_rows(streamed_df.drop("category")) == expected_fills


def test_live_loop_applies_aggregator_updates_on_top_of_stored_state(spark, tmp_path):
    requests = [
        make_request(1, 0),
        make_request(2, 0, user="known"),
        make_request(3, 60_000),
        make_request(4, 60_000, user="known"),
    ]
    data_dir = write_tables(
        tmp_path,
        **TWO_CAMPAIGNS,
        bid_requests=requests,
        state_entries=[("freq:known:first", "2")],
    )

    actual = collect_rows(
        streams.live_feedback_loop(spark, data_dir), "record_id", "winner_campaign_id"
    )

    assert actual == [(1, "first"), (2, "second"), (3, "second"), (4, None)]


@pytest.mark.parametrize(("batches", "batch_bytes"), [(1, 1 << 30), (2, 4_000)])
def test_live_loop_enforces_frequency_cap_regardless_of_batching(
    spark, tmp_path, configure, batches, batch_bytes
):
    configure(MICRO_BATCH_BYTES.key, batch_bytes)
    requests = [make_request(i, i * 60_000) for i in range(12)]
    data_dir = write_tables(
        tmp_path, **inventory(("once", "A", "5", 1)), bid_requests=requests
    )
    assert collect_rows(
        streams.live_feedback_loop(spark, data_dir, batches=batches).filter(
            "nbr IS NULL"
        ),
        "record_id",
    ) == [(0,)]


def test_stored_state_expiry_and_trimming_use_request_event_time(spark, tmp_path):
    state_entries = [
        ("freq:expiring:first", "2", 50_000),
        ("freq:nearly:first", "1"),
        ("winhistory:idle", None, None, [{"member": "gone:A", "score": 0.0}]),
    ]
    cases = [
        ("expiring", 50_000, "second"),
        ("expiring", 50_001, "first"),
        ("idle", DAY_MS, "second"),
        ("idle", DAY_MS + 12_000, "first"),
        ("nearly", 0, "first"),
        ("nearly", 2 * HOUR_MS, "second"),
        ("nearly", 3 * HOUR_MS, None),
    ]
    requests = [
        make_request(i, ts_millis, user_id)
        for i, (user_id, ts_millis, _) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path, **TWO_CAMPAIGNS, bid_requests=requests, state_entries=state_entries
    )
    actual = collect_rows(
        streams.live_feedback_loop(spark, data_dir, batches=1),
        "record_id",
        "winner_campaign_id",
    )
    assert [winner for _, winner in actual] == [winner for *_, winner in cases]


def test_live_loop_matches_replay_with_empty_initial_state(
    spark, awkward_dir, tmp_path
):
    table_names = ("advertisers", "campaigns", "creatives", "bid_requests")
    data_dir = write_tables(
        tmp_path, **{name: read_stored_rows(awkward_dir, name) for name in table_names}
    )
    assert collect_rows(
        streams.live_feedback_loop(spark, data_dir, batches=3)
    ) == expected_results(awkward_dir)


def test_auction_and_aggregator_queries_run_concurrently_until_stopped(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path,
        **TWO_CAMPAIGNS,
        bid_requests=[
            make_request(1, 0),
            make_request(2, 14_000, user="closes the window"),
        ],
    )
    loop = FeedbackLoop(
        read_inventory(spark, data_dir),
        read_table(spark, data_dir, "state_entries"),
        out,
    )
    auction_query, aggregator_query = loop.start_both(
        stream_table(spark, data_dir, "bid_requests"), "100 milliseconds"
    )
    try:
        auction_query.processAllAvailable()
        wait_for_notifications(aggregator_query)
    finally:
        auction_query.stop()
        aggregator_query.stop()
    assert collect_rows(loop.aggregator.history.read()) == [("u", "first", "A", 10_000)]
