"""Tests for the streaming bid pipeline and the state it reads from upstream writers."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from bidloom.functions.clock import DAY_MS
from bidloom.jobs import auctions, state, streams
from bidloom.jobs.common import read_inventory, read_state
from bidloom.operators.auction.rules import SECURE_MARKUP, STANDARD_STAGES
from bidloom.operators.frames import decode_impressions
from bidloom.sources.inputs import stream_table
from bidloom.sources.snapshots import SnapshotCatalog
from bidloom.streaming.bid_path import BidPipeline
from tests.builders import (
    append_stream_file,
    make_imp,
    make_impression,
    inventory,
    make_request,
    write_tables,
)
from tests.comparison import collect_rows

TWO_CAMPAIGNS = inventory(("c", "X", "5", 2), ("d", "Y", "3", 9))


def make_body_row(record_id, ts_millis=0, user="u", **imp_fields):
    return (
        record_id,
        ts_millis,
        json.dumps({"id": "r", "imp": [make_imp(**imp_fields)], "user": {"id": user}}),
    )


def test_result_and_impression_frames_match_expected_bytes(spark, tmp_path, out):
    tables = {
        **TWO_CAMPAIGNS,
        "creatives": [("v", "c", 300, 250, "http://ads.example")],
    }
    data_dir = write_tables(
        tmp_path,
        **tables,
        request_bodies=[
            make_body_row(1, 3),
            make_body_row(2, user="", secure=1),
            (3, 0, "{"),
        ],
    )

    filled, insecure, malformed = collect_rows(
        streams.stream_bid_path(spark, data_dir, out).drop("response")
    )

    price_bytes = b"\0\0\0\0\0\0\x14\x40"
    result_frame = b"\0\0\0\0\x16\2r\2u\x021\6\0\2\2c\2" + price_bytes + b"\2\2\2\2"
    assert filled == (
        1,
        200,
        None,
        5.0,
        "u",
        result_frame,
        b"\0\0\0\0\x15\2u\2c\2v\2X" + price_bytes + b"\6",
    )
    assert insecure == (
        2,
        200,
        0,
        None,
        "",
        b"\0\0\0\0\x16\2r\0\x021\0\x08\0\0\2\2\2\2",
        None,
    )
    assert malformed == (3, 400, None, None, None, None, None)
    assert {path.name for path in Path(out).glob("frames/*/topic=*")} == {
        "topic=auction_results",
        "topic=impressions",
    }


def test_stream_matches_batch_and_frames_contain_same_winners(spark, sample_dir):
    streamed_df = streams.stream_bid_path(spark, sample_dir)
    batch_df = auctions.auction_serve(
        spark, sample_dir, stages=(*STANDARD_STAGES, SECURE_MARKUP)
    )
    assert collect_rows(streamed_df, *batch_df.columns) == collect_rows(batch_df)

    fills_df = streamed_df.filter("price IS NOT NULL").selectExpr(
        "response", "impression_frame AS payload"
    )
    creative_match_expr = (
        "creative_id = get_json_object(response, '$.seatbid[0].bid[0].crid')"
    )
    assert set(collect_rows(decode_impressions(fills_df), creative_match_expr)) == {
        (True,)
    }


def test_restart_emits_no_duplicates_and_loads_new_snapshot(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "data", **TWO_CAMPAIGNS, state_entries=[("freq:seen:c", "2")]
    )
    raised_cap_dir = write_tables(tmp_path / "raised", **inventory(("c", "X", "5", 3)))
    sent_records = []

    def run_pipeline(send):
        pipeline = BidPipeline(
            SnapshotCatalog(spark, f"{out}/snapshots"),
            lambda: read_state(spark, data_dir),
            out,
            send=send,
        )
        pipeline.drain(stream_table(spark, str(tmp_path), "request_bodies"))
        return pipeline

    def fail_send(records_df):
        raise ConnectionError("stopped by the test")

    SnapshotCatalog(spark, f"{out}/snapshots").publish(
        read_inventory(spark, data_dir).snapshot(), 0
    )
    append_stream_file(
        tmp_path, "request_bodies", [make_body_row(1), make_body_row(2, user="seen")]
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_pipeline(fail_send)
    SnapshotCatalog(spark, f"{out}/snapshots").publish(
        read_inventory(spark, raised_cap_dir).snapshot(), 100
    )
    append_stream_file(
        tmp_path,
        "request_bodies",
        [make_body_row(3, 99, "seen"), make_body_row(4, 100, "seen")],
    )
    pipeline = run_pipeline(
        lambda records_df: sent_records.extend(collect_rows(records_df, "topic", "key"))
    )

    winners = collect_rows(
        pipeline.results.read(), "record_id", "inventory_version", "winner_campaign_id"
    )
    assert winners == [(1, 1, "c"), (2, 1, "d"), (3, 1, "d"), (4, 2, "c")]
    assert (
        pipeline.responses.read().count(),
        pipeline.frames.read().count(),
        len(sent_records),
    ) == (4, 8, 8)


def test_export_merges_updates_and_preserves_other_entries(spark, tmp_path):
    unsorted_members = [
        {"member": "b", "score": 1.0},
        {"member": "c", "score": -1.0},
        {"member": "a", "score": 1.0},
    ]
    state_entries = [
        ("freq:u:c", "+07"),
        ("freq:u:unreadable", "many", 5),
        ("freq:u:expired", "1", 4),
        ("winhistory:u", "stray", 0, [{"member": "old:Z", "score": -1e9}]),
        ("other", None, None, unsorted_members),
    ]
    data_dir = write_tables(
        tmp_path, state_entries=state_entries, impressions=[make_impression(1, 5)] * 2
    )
    assert collect_rows(state.state_store_export(spark, data_dir)) == [
        ("freq:u:c", "8", DAY_MS + 12_000, None),
        ("freq:u:unreadable", "many", 5, None),
        ("other", None, None, [("c", -1.0), ("a", 1.0), ("b", 1.0)]),
        ("winhistory:u", None, None, [("c:X", 10_000.0)]),
    ]


@pytest.mark.parametrize(
    ("option", "writers"),
    [
        (None, []),
        ("aggregator_dir", [streams.impression_aggregator]),
        ("merge_dir", [state.frequency_counter_merge, state.win_history_merge]),
    ],
)
def test_auctions_apply_exported_state_from_each_writer(
    spark, tmp_path, out, option, writers
):
    impressions = [
        make_impression(1, 0, category="renamed"),
        make_impression(2, 1, category="renamed"),
        make_impression(3, 2, "separated"),
    ]
    requests = [
        make_request(1),
        make_request(2, user="separated"),
        make_request(3, user="new"),
    ]
    data_dir = write_tables(
        tmp_path, **TWO_CAMPAIGNS, impressions=impressions, bid_requests=requests
    )
    writer_output_dir = f"{out}/written"
    for writer in writers:
        writer(spark, data_dir, writer_output_dir)

    exports = [
        collect_rows(
            state.state_store_export(
                spark, data_dir, out, **({option: writer_output_dir} if option else {})
            )
        )
        for _ in "12"
    ]

    assert exports[0] == exports[1]
    winners = collect_rows(
        auctions.auction_batch(spark, data_dir, state_dir=out),
        "record_id",
        "winner_campaign_id",
    )
    assert winners == [(1, "d"), (2, "d"), (3, "c")]
    lookup_df = auctions.frequency_lookup(spark, data_dir, state_dir=out).filter(
        "record_id = 1"
    )
    assert collect_rows(lookup_df, "freq_counts", "recent_categories") == [
        ([("c", 2)], ["renamed"])
    ]
