"""Tests for streaming jobs across micro-batch boundaries, restarts, failures and redeliveries."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bidloom.functions.clock import DAY_MS, HOUR_MS
from bidloom.jobs import sql, streams
from bidloom.jobs.catalog import JOBS
from bidloom.jobs.common import read_inventory
from bidloom.operators.frames import impression_frames
from bidloom.settings import SMALL_INPUT_BYTES
from bidloom.sources.inputs import read_table, stream_table
from bidloom.sources.outputs import VersionedTable
from bidloom.sources.snapshots import SnapshotCatalog
from bidloom.streaming.aggregator import ImpressionAggregator
from bidloom.streaming.auctions import ReloadingAuctions
from bidloom.streaming.cap_reached import CapReachedJob
from bidloom.streaming.replay import iter_replay_batches
from bidloom.streaming.totals import DailyDelivery
from bidloom.streaming.windows import ClosedWindowCounts
from tests.builders import (
    append_stream_file,
    make_arrow_table,
    make_impression,
    inventory,
    make_request,
    read_stored_rows,
    table,
    write_tables,
)
from tests.comparison import assert_matches_sql, run_query, collect_rows


@pytest.fixture
def fail_once_in_second_batch(monkeypatch):
    """Inject a single failure right after the first table commit of the second micro-batch."""
    original_write = VersionedTable.write
    failed_paths = []

    def write_and_fail_once(table, batch, number=None):
        commit_number = original_write(table, batch, number)
        if number == 2 and not failed_paths:
            failed_paths.append(table.path)
            raise InterruptedError("stopped by the test")
        return commit_number

    monkeypatch.setattr(VersionedTable, "write", write_and_fail_once)


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_auction", ["bid_requests"]),
        ("auction_result_archive", ["auction_results"]),
        ("stream_fill_rate", ["auction_results"]),
        ("stream_daily_delivery", ["impressions"]),
        ("stream_requests_by_outcome", ["trace_spans"]),
        ("stream_lost_events", ["auction_results", "impressions"]),
    ],
)
def test_stream_matches_sql_after_out_of_order_input_and_failure(
    spark, awkward_dir, tmp_path, out, fail_once_in_second_batch, name, streamed
):
    for file in Path(awkward_dir).iterdir():
        if file.stem not in streamed:
            (tmp_path / file.name).write_bytes(file.read_bytes())
    for batch_index in range(3):
        for table_name in streamed:
            append_stream_file(
                tmp_path,
                table_name,
                read_stored_rows(awkward_dir, table_name)[batch_index::3],
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                JOBS[name](spark, str(tmp_path), out)
        else:
            result_df = JOBS[name](spark, str(tmp_path), out)
    assert_matches_sql(result_df, sql.load(name), awkward_dir)


@pytest.mark.parametrize(
    "name", ["impression_aggregator", "stream_cap_reached", "stream_fail_open_rate"]
)
def test_replay_resumes_after_failure(
    spark, awkward_dir, out, fail_once_in_second_batch, name
):
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        JOBS[name](spark, awkward_dir, out, batches=5)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, out, batches=2), sql.load(name), awkward_dir
    )


def test_incremental_upserts_match_single_commit_backfill(spark, awkward_dir, out):
    incremental_job = ImpressionAggregator(spark, f"{out}/stepwise")
    for stream in iter_replay_batches(
        incremental_job, read_table(spark, awkward_dir, "impressions"), "arrived_ms", 5
    ):
        incremental_job.drain(stream)
    assert len(incremental_job.counters.commits()) > 1
    assert_matches_sql(
        incremental_job.summary(), sql.load("impression_aggregator"), awkward_dir
    )

    streams.impression_aggregator(spark, awkward_dir, f"{out}/backfill")
    backfill_job = ImpressionAggregator(spark, f"{out}/backfill")
    assert (
        len(backfill_job.counters.commits()) == len(backfill_job.history.commits()) == 1
    )
    assert collect_rows(backfill_job.counters.read()) == collect_rows(
        incremental_job.counters.read()
    )
    assert collect_rows(backfill_job.history.read()) == collect_rows(
        incremental_job.history.read()
    )


def make_scrape(instance, ts_millis, reading):
    return (
        instance,
        "bidder",
        "lookup_duration_seconds_bucket",
        "timeout",
        None,
        "+Inf",
        ts_millis,
        reading,
    )


INCREMENTAL_IMPRESSIONS = [
    make_impression(1, 0),
    make_impression(3, 5),
    (2, 3, *make_impression(2, 5)[2:]),
    make_impression(4, 60_000),
]
INCREMENTAL_REQUESTS = [
    make_request(1, 0),
    make_request(3, 60_000),
    make_request(2, 60_000, "other"),
    make_request(4, 90_000, "other"),
]
INCREMENTAL_SCRAPES = [
    make_scrape("a", 0, 1.0),
    make_scrape("b", 5, 1.0),
    make_scrape("a", 5, 3.0),
    make_scrape("b", 9, 2.0),
]


@pytest.mark.parametrize(
    ("name", "log", "logged"),
    [
        ("impression_aggregator", "impressions", INCREMENTAL_IMPRESSIONS),
        ("stream_window_counts", "impressions", INCREMENTAL_IMPRESSIONS),
        (
            "stream_cap_reached",
            "impressions",
            [make_impression(i, min(i, 2)) for i in range(1, 5)],
        ),
        ("stream_fail_open_rate", "metric_samples", INCREMENTAL_SCRAPES),
        ("stream_closed_loop", "bid_requests", INCREMENTAL_REQUESTS),
        ("live_feedback_loop", "bid_requests", INCREMENTAL_REQUESTS),
    ],
)
def test_resumed_replay_includes_new_rows_at_high_water_mark(
    spark, tmp_path, out, name, log, logged
):
    inventory_tables = inventory(("c", "X", "1", 3))
    JOBS[name](
        spark,
        write_tables(tmp_path / "before", **inventory_tables, **{log: logged[:2]}),
        out,
        batches=1,
    )
    updated_dir = write_tables(tmp_path / "grown", **inventory_tables, **{log: logged})
    assert (
        collect_rows(JOBS[name](spark, updated_dir, out, batches=1))
        == collect_rows(JOBS[name](spark, updated_dir, batches=1))
        != []
    )


def test_resumed_replay_rejects_new_rows_before_high_water_mark(spark, tmp_path, out):
    streams.impression_aggregator(
        spark, write_tables(tmp_path, impressions=[make_impression(5, 0)]), out
    )
    updated_dir = write_tables(
        tmp_path, impressions=[make_impression(4, 0), make_impression(5, 0)]
    )
    with pytest.raises(ValueError, match="gained rows before arrived_ms 5"):
        streams.impression_aggregator(spark, updated_dir, out)


def test_restarted_auction_reuses_initial_inventory_and_state_and_shards_by_user(
    spark, tmp_path, out
):
    def run_auction(campaign_id, state_entries, *requests):
        for table_name, rows in {
            **inventory((campaign_id, "X", "1", 1)),
            "state_entries": state_entries,
        }.items():
            pq.write_table(
                make_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        append_stream_file(tmp_path, "bid_requests", requests)
        return collect_rows(
            streams.stream_auction(spark, str(tmp_path), out),
            "record_id",
            "winner_campaign_id",
        )

    run_auction("old", [("freq:capped:old", "1")], make_request(1))
    assert run_auction("new", [], make_request(2), make_request(3, user="capped")) == [
        (1, "old"),
        (2, "old"),
        (3, None),
    ]
    assert (
        len(
            {
                file.parent.name
                for file in Path(out).glob("impressions/*/shard=*/*.parquet")
            }
        )
        == 1
    )


def deliver(spark, job, batch_id, *impressions):
    job.deliver(job.plan(table(spark, "impressions", impressions)), batch_id)


def test_aggregator_counts_late_impression_once_and_drops_those_past_allowed_lateness(
    spark, out
):
    job = ImpressionAggregator(spark, out)
    deliver(
        spark,
        job,
        0,
        *(make_impression(i, i * 1_000) for i in range(1, 6)),
        make_impression(6, 13_999, user="other"),
    )
    second_batch = [
        make_impression(5, 5_000),
        make_impression(7, 9_000),
        make_impression(8, 14_000, user="other"),
        make_impression(9, 9_000),
    ]
    for _ in range(2):
        deliver(spark, job, 1, *second_batch)
    assert collect_rows(job.summary(), "user_id", "counter", "last_window_end_ms") == [
        ("other", 2, 20_000),
        ("u", 6, 10_000),
    ]


def test_aggregator_merges_counter_runs_on_late_impression_and_trims_history(
    spark, out
):
    job = ImpressionAggregator(spark, out)
    deliver(
        spark,
        job,
        0,
        make_impression(1, 0, category="old"),
        make_impression(2, DAY_MS + 10_000),
    )
    assert collect_rows(job.counters.read(), "counter") == [(1,)]
    late_impression = make_impression(3, DAY_MS + 9_999, category="late")
    deliver(
        spark,
        job,
        1,
        late_impression,
        make_impression(4, DAY_MS + HOUR_MS, campaign="d"),
    )
    assert collect_rows(job.counters.read(), "campaign_id", "counter") == [
        ("c", 3),
        ("d", 1),
    ]
    assert collect_rows(job.history.read()) == [
        ("u", "c", "X", DAY_MS + 20_000),
        ("u", "d", "X", DAY_MS + HOUR_MS + 10_000),
    ]


def test_aggregator_defers_upserting_small_batches_into_large_state(
    spark, week_dir, tmp_path, out, configure
):
    configure(SMALL_INPUT_BYTES.key, 0)
    job = ImpressionAggregator(spark, out)
    job.start_from(read_table(spark, week_dir, "state_entries"))
    for i in range(3):
        deliver(spark, job, i, make_impression(i, i * 60_000))

    assert job.counters.last_number() == job.history.last_number() == 1
    restarted_job = ImpressionAggregator(spark, out)
    assert collect_rows(
        restarted_job.user_state(0).counters.filter("user_id = 'u'"), "counter"
    ) == [(3,)]
    restarted_job.upsert()
    assert collect_rows(
        restarted_job.counters.read().filter("user_id = 'u'"), "counter"
    ) == [(3,)]
    assert (
        restarted_job.history.read().count() == job.history.read(before=1).count() + 1
    )


def test_aggregator_accepts_raw_frames(spark, tmp_path, out):
    frames_df = impression_frames(
        table(spark, "impressions", [make_impression(1, 0), make_impression(2, 1)])
    )
    append_stream_file(
        tmp_path,
        "impression_frames",
        [*frames_df.toArrow().to_pylist(), (3, 3, None, b"\1")],
    )
    job = ImpressionAggregator(spark, out, checkpoint_dir=str(tmp_path / "elsewhere"))
    job.drain(stream_table(spark, str(tmp_path), "impression_frames"))
    assert collect_rows(job.summary(), "user_id", "campaign_id", "counter") == [
        ("u", "c", 2)
    ]


def test_closed_windows_are_appended_once_and_late_rows_reported(spark, tmp_path, out):
    def run_batch(*impressions):
        append_stream_file(tmp_path, "impressions", impressions)
        job = ClosedWindowCounts(spark, out)
        job.drain(stream_table(spark, str(tmp_path), "impressions"))
        windows = collect_rows(
            job.windows.read(), "window_end_ms", "category", "impressions"
        )
        return windows, collect_rows(job.late_rows.read(), "dropped")

    assert run_batch(
        make_impression(1, 5_000, category="first"), make_impression(2, 11_999)
    ) == ([], [])
    closed_windows = [(10_000, "first", 2)]
    assert run_batch(
        make_impression(1, 5_000, category="first"),
        make_impression(3, 1),
        make_impression(4, 12_000),
    ) == (closed_windows, [])
    assert run_batch(make_impression(5, 9_000)) == (closed_windows, [(1,)])


def test_pre_epoch_windows_close_normally(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, impressions=[make_impression(1, -25_000), make_impression(2, -5_000)]
    )
    assert collect_rows(
        streams.stream_window_counts(spark, data_dir, batches=1), "window_end_ms"
    ) == [(-20_000,)]


def test_redelivery_watermark_bounds_deduplication_state_but_not_event_lateness(
    spark, tmp_path, out
):
    def make_arrival(record_id, arrived_ms):
        return (record_id, arrived_ms, *make_impression(record_id, 0)[2:])

    job = DailyDelivery(table(spark, "campaigns", []), out, redelivery_ms=HOUR_MS)
    for impressions in (
        [make_arrival(1, 1), make_arrival(2, DAY_MS)],
        [make_arrival(1, 1), make_arrival(2, DAY_MS), make_arrival(3, DAY_MS)],
    ):
        append_stream_file(tmp_path, "impressions", impressions)
        query = job.start(
            stream_table(spark, str(tmp_path), "impressions"), interval=None
        )
        query.awaitTermination()

    assert collect_rows(job.table.read(), "impressions") == [(3,)]
    assert {
        operator.operatorName: operator.numRowsTotal
        for operator in query.lastProgress.stateOperators
    }["dedupe"] == 2
    job.drain(stream_table(spark, str(tmp_path), "impressions"))
    assert collect_rows(job.late_rows.read(), "dropped") == [(1,)]


def test_replayed_window_counts_are_between_on_time_and_total_counts(spark, sample_dir):
    bounds = run_query(
        sample_dir,
        """
        SELECT user_id, campaign_id, window_end, count(*) FILTER (overdue_ms < 2000) AS punctual, count(*) AS total
        FROM ${arrivals} WHERE window_end + 2000 <= (SELECT max(ts_millis) FROM impressions) GROUP BY ALL
        """,
    )
    emitted_rows = collect_rows(streams.stream_window_counts(spark, sample_dir))
    counts = {row[:3]: row[4] for row in emitted_rows}
    assert len(counts) == len(emitted_rows)
    for row in bounds:
        assert (
            row["punctual"]
            <= counts.pop((row["user_id"], row["campaign_id"], row["window_end"]), 0)
            <= row["total"]
        )
    assert not counts


def test_expired_counter_runs_are_evicted_and_cap_can_be_reached_again(spark, out):
    job = CapReachedJob(
        table(spark, "campaigns", inventory(("c", "X", "1", 2))["campaigns"]), out
    )
    deliver(spark, job, 0, make_impression(1, 0), make_impression(2, 0, user="gone"))
    second_batch = [
        make_impression(1, 0),
        make_impression(3, 5),
        make_impression(4, 6),
        make_impression(5, 2 * DAY_MS),
        make_impression(6, 3 * DAY_MS),
    ]
    deliver(spark, job, 1, *random.Random(1).sample(second_batch, len(second_batch)))
    assert collect_rows(job.events.read(), "record_id", "run_start_ms") == [
        (3, 0),
        (6, 2 * DAY_MS),
    ]
    assert collect_rows(job.runs.read(), "user_id", "counter") == [("u", 2)]


def test_impression_at_latest_timestamp_counts_toward_cap_despite_lower_id(spark, out):
    job = CapReachedJob(
        table(spark, "campaigns", inventory(("c", "X", "1", 3))["campaigns"]), out
    )
    deliver(spark, job, 0, make_impression(5, 0))
    deliver(
        spark,
        job,
        1,
        make_impression(4, 0),
        make_impression(5, 0),
        make_impression(6, 1),
        make_impression(7, 2),
    )
    assert collect_rows(job.events.read(), "record_id") == [(6,)]


def test_running_auction_loads_new_snapshot_and_uses_previous_for_late_requests(
    spark, tmp_path, out
):
    catalog = SnapshotCatalog(spark, f"{out}/snapshots")

    def publish_snapshot(campaign_id, effective_ms):
        data_dir = write_tables(
            tmp_path / campaign_id, **inventory((campaign_id, "X", "1", 1))
        )
        catalog.publish(read_inventory(spark, data_dir).snapshot(), effective_ms)

    publish_snapshot("old", 0)
    append_stream_file(tmp_path, "bid_requests", [make_request(1, 50)])
    job = ReloadingAuctions(catalog, out)
    query = job.start(
        stream_table(spark, str(tmp_path), "bid_requests"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        publish_snapshot("new", 100)
        table(
            spark, "bid_requests", [make_request(2, 100), make_request(3, 99)]
        ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/bid_requests.parquet")
        while job.impressions.last_number() < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    actual = collect_rows(
        job.results.read(), "record_id", "inventory_version", "winner_campaign_id"
    )
    assert actual == [(1, 1, "old"), (2, 2, "new"), (3, 1, "old")]
    assert collect_rows(job.impressions.read(), "record_id", "campaign_id") == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
    ]
