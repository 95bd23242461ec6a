"""Tests for binary topic frames, using a reference encoder and round-trip decoding."""

import datetime
import struct
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bidloom.jobs import topics
from bidloom.operators import frames
from bidloom.outcomes import FUNNEL_COLUMNS, OUTCOMES
from bidloom.sources import connectors
from tests.builders import make_impression, read_stored_rows, table, write_tables
from tests.comparison import read_latest_commit, collect_rows


def long(number):
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining >= 128:
        remaining, encoded = remaining // 128, encoded + bytes([128 + remaining % 128])
    return encoded + bytes([remaining])


def text(value):
    return long(len(value.encode())) + value.encode()


def double(value):
    return struct.pack("<d", value)


def encode_impression_frame(*fields):
    return (
        b"\0\0\0\0\x15"
        + b"".join(map(text, fields[:4]))
        + double(fields[4])
        + long(fields[5])
    )


def encode_result_frame(row):
    if row["outcome"] not in OUTCOMES:
        return None
    winner_fields = ((row["winner_campaign_id"], text), (row["winner_price"], double))
    return b"".join(
        [
            b"\0\0\0\0\x16",
            *(text(row[name]) for name in ("request_id", "user_id", "imp_id")),
            long(row["ts_millis"]),
            long(OUTCOMES.index(row["outcome"])),
            *(
                long(0) if value is None else long(1) + encode(value)
                for value, encode in winner_fields
            ),
            *(long(row[name]) for name in FUNNEL_COLUMNS),
        ]
    )


def test_extreme_values_round_trip(spark):
    rows = [
        ("", "", "", "", 0.0, 0),
        ("😀ü\0", "x" * 63, "x" * 64, "x" * 9_000, -1.7976931348623157e308, -(2**63)),
        ("u", "c", "v", "A", 5e-324, 2**63 - 1),
        ("u", "c", "v", "A", 0.1 + 0.2, -65),
    ]
    encoded_df = frames.impression_frames(
        table(spark, "impressions", [(i, 0, *row) for i, row in enumerate(rows)])
    )

    actual = collect_rows(
        frames.decode_impressions(encoded_df),
        "record_id",
        "payload",
        "status",
        *frames.IMPRESSION_FIELDS,
    )

    assert actual == [
        (i, encode_impression_frame(*row), "ok", *row) for i, row in enumerate(rows)
    ]


def test_frames_are_routed_to_tables_by_status(spark, tmp_path, out):
    # Synthetic frames, most of them intentionally corrupt.
    valid_frame = encode_impression_frame("u", "c", "v", "A", 1.5, 1_700_000_000_000)
    statuses = {valid_frame[:length]: "corrupt" for length in range(len(valid_frame))}
    statuses |= {
        valid_frame: "ok",
        valid_frame + b"\xff": "ok",
        None: "empty",
        b"\0\0\0\0\x16": "other",
        b"\0\1\0\0\x15": "other",
    }
    statuses |= {
        valid_frame[:5] + length + valid_frame[6:]: "corrupt"
        for length in (long(-1), long(2**40), b"\xff" * 11)
    }
    statuses[b"\1" + valid_frame[1:]] = "corrupt"
    records = [(i, 0, None, payload) for i, payload in enumerate(statuses)]
    data_dir = write_tables(tmp_path, impression_frames=records * 2)

    actual = collect_rows(topics.impression_frame_ingest(spark, data_dir, out))

    decoded = ("u", "c", "v", "A", 1.5, 1_700_000_000_000)
    expected = [
        (status, *(decoded if status == "ok" else [None] * 6))
        for status in statuses.values()
    ]
    assert actual == [(i, *row) for i, row in enumerate(expected)]
    corrupt_payloads = collect_rows(
        spark.read.parquet(f"{out}/corrupt_frames"), "payload"
    )
    assert corrupt_payloads == sorted(
        (payload,) for payload, status in statuses.items() if status == "corrupt"
    )
    with pytest.raises(StreamingQueryException, match="is corrupt"):
        topics.impression_frame_ingest(spark, data_dir, strict=True)


def test_stored_frames_reencode_to_original_bytes(spark, week_dir):
    payloads = {
        row["record_id"]: row["payload"]
        for row in read_stored_rows(week_dir, "impression_frames")
    }
    actual = collect_rows(topics.impression_frame_ingest(spark, week_dir))
    decoded = [row for row in actual if row[1] == "ok"]
    assert [row[0] for row in actual] == sorted(payloads) and len(decoded) > 0.9 * len(
        actual
    )
    assert all(
        payloads[row[0]].startswith(encode_impression_frame(*row[2:]))
        for row in decoded
    )


def test_published_topics_are_deduplicated_and_ordered_per_user(
    spark, awkward_dir, out
):
    results = read_stored_rows(awkward_dir, "auction_results")
    expected = {
        ("auction_results", row["record_id"], encode_result_frame(row))
        for row in results
    }
    for row in read_stored_rows(awkward_dir, "impressions"):
        expected.add(
            (
                "impressions",
                row["record_id"],
                encode_impression_frame(*map(row.get, frames.IMPRESSION_FIELDS)),
            )
        )

    published_df = topics.event_frame_publish(spark, awkward_dir, out)

    assert collect_rows(published_df, "topic", "record_id", "payload") == sorted(
        expected
    )
    assert collect_rows(
        read_latest_commit(spark, f"{out}/unencodable_records")
    ) == sorted(row[:2] for row in expected if row[2] is None)
    files = sorted(Path(out).glob("frames/*/topic=impressions/shard=[0-5]/*.parquet"))
    written = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    user_groups = groupby(written, lambda row: row["msg_key"])
    arrivals_per_user = [
        [(row["arrived_ms"], row["record_id"]) for row in user_rows]
        for _, user_rows in user_groups
    ]
    assert len(written) == sum(row[0] == "impressions" for row in expected)
    assert len(arrivals_per_user) == len({row["msg_key"] for row in written})
    assert all(arrivals == sorted(arrivals) for arrivals in arrivals_per_user)


def result(record_id):
    return (record_id, record_id, "r", "u", "1", 0, "FILLED", "c", 1.0, 4, 3, 2, 1)


def make_null_variants(make_row):
    return [
        (*make_row(i)[:i], None, *make_row(i)[i + 1 :]) for i in range(len(make_row(0)))
    ]


def test_records_with_null_required_fields_are_reported_and_returned_once(
    spark, tmp_path, out
):
    # Synthetic data: column N is null in record N, every row is duplicated, and two distinct impressions share id 2.
    impressions = [
        *make_null_variants(lambda i: make_impression(i, 0)),
        make_impression(2, None),
    ]
    results = make_null_variants(result)
    data_dir = write_tables(
        tmp_path, impressions=impressions * 2, auction_results=results * 2
    )
    expected = [
        ("auction_results", record_id) for record_id in (2, 3, 4, 5, 6, 9, 10, 11, 12)
    ]
    expected += [("impressions", record_id) for record_id in (2, 2, 3, 4, 5, 6, 7)]

    published_df = topics.event_frame_publish(spark, data_dir, out)

    assert published_df.count() == len(impressions) + len(results)
    assert (
        collect_rows(published_df.filter("payload IS NULL"), "topic", "record_id")
        == expected
    )
    assert (
        collect_rows(read_latest_commit(spark, f"{out}/unencodable_records"))
        == expected
    )
    assert collect_rows(
        read_latest_commit(spark, f"{out}/frames"), *published_df.columns
    ) == collect_rows(published_df.filter("payload IS NOT NULL"))


def test_empty_input_produces_no_frames_and_empty_report(spark, tmp_path, out):
    assert (
        collect_rows(topics.event_frame_publish(spark, write_tables(tmp_path), out))
        == []
    )
    assert (
        collect_rows(
            read_latest_commit(spark, f"{out}/unencodable_records"),
            "topic",
            "record_id",
        )
        == []
    )


def test_encodable_records_are_read_directly_from_published_table(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, impressions=[make_impression(1, 0)], auction_results=[result(1)]
    )
    published_df = topics.event_frame_publish(spark, data_dir, out)
    assert [f"{out}/frames/" in file for file in published_df.inputFiles()] == [
        True,
        True,
    ]


def test_hot_key_records_are_written_by_multiple_tasks_in_arrival_order(
    spark, tmp_path, configure, out
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data_dir = write_tables(
        tmp_path, auction_results=[result(i * 7 % 1_000) for i in range(1_000)]
    )
    topics.event_frame_publish(spark, data_dir, out)
    files = sorted(Path(out).glob("frames/*/topic=auction_results/shard=*/*.parquet"))
    arrivals = [
        row["arrived_ms"]
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 4 and arrivals == list(range(1_000))


def test_frames_round_trip_through_kafka_record_schema(spark):
    encoded_df = frames.impression_frames(
        table(spark, "impressions", [make_impression(1, 9)])
    )
    sent = connectors.to_kafka_records(encoded_df).first()
    arrival_time = datetime.datetime.fromtimestamp(5, datetime.UTC)
    kafka_df = spark.createDataFrame(
        [
            (sent.key.encode(), sent.value, partition, 7, arrival_time)
            for partition in (0, 1)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    decoded_df = frames.decode_impressions(connectors.from_kafka_records(kafka_df))
    actual = collect_rows(decoded_df, "record_id", "arrived_ms", "msg_key", "ts_millis")
    assert actual == [(7, 5_000, "u", 9), (2**48 + 7, 5_000, "u", 9)]
