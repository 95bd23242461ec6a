"""Tests for point-in-time state lookups: shuffle behavior and handling of incomplete and duplicate rows."""

import random
import re

import pytest

from bidloom.functions.clock import HOUR_MS
from bidloom.jobs import sql
from bidloom.jobs.catalog import JOBS
from tests.builders import (
    make_imp,
    make_impression,
    inventory,
    make_request,
    write_tables,
)
from tests.comparison import assert_matches_sql, collect_rows


def get_shuffled_columns(df, capsys):
    """Return the set of input column names for each shuffle in the query plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(r"\d\) Exchange\nInput.*", capsys.readouterr().out)
    return [set(re.findall(r"(\w+)#\d", columns)) for columns in exchange_inputs]


@pytest.fixture
def gappy_dir(tmp_path):
    # Synthetic data with missing values, duplicate rows, and two distinct impressions that share a record id.
    impressions = [
        *[make_impression(1, 0)] * 2,
        make_impression(None, 1),
        make_impression(2, 0, None),
        make_impression(3, None),
        make_impression(4, 0, "v", None, "Y"),
        make_impression(4, 0, "v", "c", None),
    ]
    bid_requests = [
        *[make_request(1, 12_000)] * 2,
        make_request(2, 12_000, "v"),
        make_request(3, None),
        make_request(4, 12_000, None),
        make_request(5, 12_000, imp=[]),
        make_request(6, 12_000, imp=[make_imp(width=None)]),
        make_request(7, 12_000, enrich_ok=False),
        make_request(8, 2 * HOUR_MS),
    ]
    inventory_tables = inventory(
        ("c", "Z", "5", 2), ("d", "X", "3", 9), ("e", "Y", "1", 9)
    )
    return write_tables(
        tmp_path, **inventory_tables, impressions=impressions, bid_requests=bid_requests
    )


@pytest.mark.parametrize(
    "job, later",
    [("auction_asof_replay", ("e", 1)), ("auction_sliding_replay", ("d", 2))],
)
def test_replays_handle_incomplete_and_duplicate_rows(spark, gappy_dir, job, later):
    actual = collect_rows(
        JOBS[job](spark, gappy_dir),
        "record_id",
        "winner_campaign_id",
        "candidates_after_freq_compsep",
    )
    assert actual == [
        *[(1, "e", 1)] * 2,
        (2, "c", 2),
        (3, "c", 3),
        (4, "c", 3),
        (6, None, 0),
        (7, "c", 3),
        (8, *later),
    ]


def test_empty_impression_log_excludes_no_campaigns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **inventory(("c", "X", "5", 1)), bid_requests=[make_request(1)]
    )
    assert collect_rows(
        JOBS["auction_asof_replay"](spark, data_dir), "winner_campaign_id"
    ) == [("c",)]
    assert collect_rows(JOBS["enrichment_asof"](spark, data_dir)) == [(1, "u", [], [])]


@pytest.mark.parametrize("broadcast_bytes", [-1, "1g"])
def test_replay_shuffles_requests_once_without_state_columns(
    spark, sample_dir, configure, capsys, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    shuffles = get_shuffled_columns(
        JOBS["auction_asof_replay"](spark, sample_dir), capsys
    )
    request_shuffles = [columns for columns in shuffles if "request_id" in columns]
    assert len(request_shuffles) == 1 and not request_shuffles[0] & {
        "capped_campaigns",
        "recent_categories",
    }


def test_asof_lookup_handles_incomplete_and_duplicate_rows(spark, gappy_dir):
    assert collect_rows(JOBS["enrichment_asof"](spark, gappy_dir)) == [
        *[(1, "u", [("c", 2)], ["X"])] * 2,
        (2, "v", [("c", 1)], [None, "Y"]),
        (3, "u", [], []),
        (4, "anonymous", [], []),
        (6, "u", [], []),
        (7, "u", [("c", 2)], ["X"]),
        (8, "u", [("c", 2)], ["X"]),
    ]


def test_category_timeline_handles_incomplete_and_duplicate_rows(spark, gappy_dir):
    assert collect_rows(JOBS["recent_category_timeline"](spark, gappy_dir)) == [
        (None, 12_000, None, ["X"], 1),
        ("u", None, 12_000, [], 0),
        ("u", 12_000, None, ["X"], 1),
        ("v", 12_000, None, [None, "Y"], 2),
    ]


def test_wins_near_hour_boundaries_stay_recent_for_exactly_one_hour(spark, tmp_path):
    rng = random.Random(0)
    timestamps = [
        hour * HOUR_MS + offset
        for hour in range(-14, 15)
        for offset in (-20_000, -10_000, 0)
    ]
    impressions = [
        make_impression(i, *map(rng.choice, (timestamps, "uvw", "cd", "XYZ")))
        for i in range(600)
    ]
    data_dir = write_tables(tmp_path, impressions=impressions)
    assert_matches_sql(
        JOBS["recent_category_timeline"](spark, data_dir),
        sql.load("recent_category_timeline"),
        data_dir,
    )


def test_wins_are_aggregated_before_explode_and_collected_after_last_shuffle(
    spark, sample_dir, capsys
):
    JOBS["recent_category_timeline"](spark, sample_dir).explain()
    plan_nodes = re.findall(
        r"Exchange|Generate|partial_collect_list|FileScan", capsys.readouterr().out
    )
    assert ("Generate", "FileScan") not in zip(plan_nodes, plan_nodes[1:])
    assert "partial_collect_list" not in plan_nodes[plan_nodes.index("Exchange") :]


def test_ranking_does_not_duplicate_user_and_time_columns_in_structs(
    spark, sample_dir, capsys
):
    JOBS["enrichment_asof"](spark, sample_dir).explain("formatted")
    plan_before_ranking = capsys.readouterr().out.split("count(point#")[0]
    structs = re.findall(r"struct\(.*? AS (?:point|span)#", plan_before_ranking)
    assert len(structs) == 3 and not re.search(
        "user_id|moment|valid_from_ms|valid_to_ms|added", " ".join(structs)
    )
