"""Tests for auction rule boundary conditions, outputs and query plan."""

import json
import math
from functools import partial

import pytest

from bidloom.jobs import auction_reports, auctions, streams
from bidloom.jobs.common import (
    read_inventory,
    read_slots,
    read_state,
    read_slots_without_state,
)
from bidloom.operators.auction.core import Auction
from bidloom.operators.auction.enrichment import with_empty_state
from bidloom.operators.auction.rules import BLOCKING, FLOOR, ListRule, Rule, Stage
from bidloom.operators.auction.shortlist import find_winners, build_shortlist
from bidloom.operators.requests.slots import extract_first_slots
from bidloom.sources.inputs import stream_table
from tests import brute_force
from tests.builders import make_imp, inventory, make_request, write_tables
from tests.comparison import read_latest_commit, run_query, collect_rows

THREE_CAMPAIGNS = inventory(
    ("high", "CAT7-2", "5", 3), ("middle", "CAT7", "3", 1), ("low", "CAT1", "1.5", 1)
)


def test_rule_boundary_conditions(spark, tmp_path, out):
    all_categories = ["CAT7-2", "CAT7", "CAT1"]
    cases = [
        ({}, ("high", None)),
        ({"bcat": ["CAT7", "cat7-2"]}, ("high", None)),
        ({"bcat": ["CAT7-2"], "badv": ["middle.example"]}, ("low", None)),
        ({"floor": 5.0}, ("high", None)),
        ({"floor": 5.01}, (None, 203)),
        ({"bcat": all_categories}, (None, 201)),
        ({"imp": [make_imp(250, 300), make_imp()]}, (None, 200)),
        ({"user": "below cap"}, ("high", None)),
        ({"user": "at:cap"}, ("middle", None)),
        ({"usr": {"buyeruid": "at:cap"}}, ("middle", None)),
        ({"usr": None}, (None, 202)),
        ({"usr": None, "enrich_ok": False}, ("high", None)),
        ({"user": ""}, ("high", None)),
    ]
    state_entries = [
        ("freq:below cap:high", "2"),
        ("freq:at:cap:high", "3"),
        ("freq::high", "9"),
        (
            "winhistory:anonymous",
            None,
            None,
            [
                {"member": f"any:{category}", "score": 0.0}
                for category in all_categories
            ],
        ),
    ]
    requests = [make_request(i, **fields) for i, (fields, _) in enumerate(cases)]
    data_dir = write_tables(
        tmp_path, **THREE_CAMPAIGNS, bid_requests=requests, state_entries=state_entries
    )

    actual = collect_rows(
        auctions.auction_batch(spark, data_dir, out),
        "record_id",
        "winner_campaign_id",
        "nbr",
    )

    assert actual == [(i, *expected) for i, (_, expected) in enumerate(cases)]


def test_rerun_is_idempotent(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        **THREE_CAMPAIGNS,
        bid_requests=[
            make_request(1, 77),
            make_request(2, floor=9.0),
            make_request(3, imp=[]),
        ],
    )

    assert collect_rows(auctions.auction_batch(spark, data_dir, out)) == collect_rows(
        auctions.auction_batch(spark, data_dir, out)
    )
    assert collect_rows(
        read_latest_commit(spark, f"{out}/auction_results"), "record_id", "nbr"
    ) == [(1, None), (2, 203)]
    assert collect_rows(read_latest_commit(spark, f"{out}/impressions")) == [
        (1, 77, "u", "high", "high-banner", "CAT7-2", 5.0, 77)
    ]
    assert collect_rows(
        read_latest_commit(spark, f"{out}/rejected_requests"), "record_id"
    ) == [(3,)]


def test_tie_breaking_is_uniform_and_depends_on_seed(spark, tmp_path):
    tied_inventory = inventory(
        ("a", "A", "2", 1), ("b", "B", "2", 1), ("c", "C", "1", 1)
    )
    tied_inventory["creatives"].append(("a-second", "a", 300, 250, ""))
    data_dir = write_tables(
        tmp_path,
        **tied_inventory,
        bid_requests=[make_request(i, id="retried") for i in range(3_000)],
    )

    share_dfs = [
        auction_reports.tie_break_shares(spark, data_dir, seed) for seed in (1, 2)
    ]
    wins_by_seed = [dict(collect_rows(df, "creative_id", "wins")) for df in share_dfs]

    assert wins_by_seed[0] != wins_by_seed[1]
    for wins in wins_by_seed:
        assert sorted(wins) == ["a-banner", "a-second", "b-banner"]
        assert list(wins.values()) == pytest.approx(
            [1_000] * 3, abs=3 * math.sqrt(1_000)
        )


def test_custom_stages_are_applied_in_order(spark, tmp_path):
    requests = [
        make_request(1, site={"id": "news"}),
        make_request(2, site={"id": "kids"}),
        make_request(3),
        make_request(4, user="cap 1"),
    ]
    data_dir = write_tables(tmp_path, **THREE_CAMPAIGNS, bid_requests=requests)
    stages = [
        Stage(
            "site",
            [
                Rule(
                    "unwelcome",
                    "site.id = 'kids' OR site.id = 'news' AND {advertiser_id} = 'high-owner'",
                )
            ],
        ),
        BLOCKING,
        Stage(
            "rare",
            [
                ListRule(
                    "rare",
                    "frequency_cap",
                    "if(user_id = 'cap 1', array(3L, NULL), NULL)",
                )
            ],
        ),
        FLOOR,
    ]

    result_df = Auction(read_inventory(spark, data_dir).offers(), stages).run(
        read_slots_without_state(spark, data_dir)
    )

    assert collect_rows(
        result_df,
        "record_id",
        "candidates_after_site",
        "candidates_after_rare",
        "outcome",
        "nbr",
    ) == [
        (1, 2, 2, "FILLED", None),
        (2, 0, 0, "NO_FILL_OTHER", 0),
        (3, 3, 3, "FILLED", None),
        (4, 3, 2, "FILLED", None),
    ]


@pytest.mark.parametrize(
    "job", [auctions.auction_batch, auctions.auction_serve, streams.stream_auction]
)
def test_event_writing_jobs_accept_custom_stages(spark, tmp_path, out, job):
    body = json.dumps({"id": "r", "imp": [make_imp()]})
    data_dir = write_tables(
        tmp_path,
        **THREE_CAMPAIGNS,
        bid_requests=[make_request(1)],
        request_bodies=[(1, 0, body)],
    )
    job(
        spark,
        data_dir,
        out,
        stages=[BLOCKING, Stage("cheap", [Rule("dear", "{bid_price} > 2")]), FLOOR],
    )
    funnel_cols = ("candidates_after_freq_compsep", "candidates_after_floor")
    assert collect_rows(
        read_latest_commit(spark, f"{out}/auction_results"),
        "winner_campaign_id",
        *funnel_cols,
    ) == [("low", 3, 1)]


def test_rejects_duplicate_stage_names(spark, sample_dir):
    with pytest.raises(ValueError, match="distinct"):
        Auction(read_inventory(spark, sample_dir).offers(), [FLOOR, FLOOR])


def test_auction_runs_as_stateless_streaming_query(spark, sample_dir, out):
    slots_df = with_empty_state(
        extract_first_slots(stream_table(spark, sample_dir, "bid_requests"))
    )
    stream_df = (
        Auction(read_inventory(spark, sample_dir).offers())
        .run(slots_df)
        .select("record_id", "winner_creative_id")
    )

    writer = stream_df.writeStream.trigger(availableNow=True)
    query = writer.start(f"{out}/rows", checkpointLocation=f"{out}/checkpoint")
    query.awaitTermination()

    assert query.lastProgress.stateOperators == []
    batch_df = auctions.auction_stateless(spark, sample_dir)
    assert collect_rows(spark.read.parquet(f"{out}/rows")) == collect_rows(
        batch_df, *stream_df.columns
    )


def test_responses_results_and_impressions_are_consistent(spark, tmp_path, out):
    bodies = [
        json.dumps({"id": "won", "imp": [make_imp()]}),
        json.dumps({"id": "lost", "imp": [make_imp(bidfloor=99)]}),
        json.dumps({"id": "empty", "imp": []}),
        None,
    ]
    tables = {**THREE_CAMPAIGNS, "creatives": [("blank", "high", 300, 250, "")]}
    data_dir = write_tables(
        tmp_path,
        **tables,
        request_bodies=[(i, 5, body) for i, body in enumerate(bodies)],
    )

    responses = collect_rows(auctions.auction_serve(spark, data_dir, out))

    assert [row[1:4] for row in responses] == [
        (200, None, 5.0),
        (200, 203, None),
        (400, None, None),
        (400, None, None),
    ]
    creative = {
        "cid": "high",
        "crid": "blank",
        "adid": "blank",
        "cat": ["CAT7-2"],
        "w": 300,
        "h": 250,
        "adm": "",
    }
    bid = {"id": "bid-0", "impid": "1", "price": 5.0, **creative}
    assert json.loads(responses[0][4]) == {
        "id": "won",
        "seatbid": [{"seat": "high-owner", "bid": [bid]}],
    }
    assert json.loads(responses[1][4]) == {"id": "lost", "nbr": 203}
    assert collect_rows(
        read_latest_commit(spark, f"{out}/responses", "text")
    ) == sorted(row[4:] for row in responses[:2])
    assert collect_rows(
        read_latest_commit(spark, f"{out}/auction_results"),
        "record_id",
        "winner_creative_id",
    ) == [(0, "blank"), (1, None)]
    assert collect_rows(
        read_latest_commit(spark, f"{out}/impressions"), "record_id", "creative_id"
    ) == [(0, "blank")]
    assert collect_rows(
        read_latest_commit(spark, f"{out}/rejected_bodies"), "record_id", "status"
    ) == [(2, "no_imp"), (3, "malformed")]


def test_uploaded_inventory_winners_match_brute_force(spark, awkward_dir):
    offers = run_query(
        awkward_dir,
        """
        WITH loaded AS ${inventory_csv_load}
        SELECT v.id AS creative_id, v.campaign_id, v.width, v.height, a.domain, c.category, c.frequency_cap,
               c.bid_price::DOUBLE AS bid
        FROM loaded v JOIN loaded c ON c.entity = 'campaign' AND c.id = v.campaign_id AND c.active
        JOIN loaded a ON a.entity = 'advertiser' AND a.id = c.advertiser_id
        """,
    )
    counters = {
        row["store_key"]: row["counter"]
        for row in run_query(awkward_dir, "FROM ${stored_counters}")
    }
    categories = run_query(awkward_dir, "FROM ${stored_categories}")
    slots = run_query(awkward_dir, "FROM ${slots} ORDER BY record_id")

    def get_frequency_count(user_id, campaign_id):
        return counters.get(f"freq:{user_id}:{campaign_id}", 0)

    for slot, actual in zip(
        slots,
        collect_rows(auctions.auction_large_inventory(spark, awkward_dir)),
        strict=True,
    ):
        user_id = slot["user_id"]
        recent_categories = {
            row["category"] for row in categories if row["user_id"] == user_id
        }
        expected = brute_force.decide(
            slot, offers, partial(get_frequency_count, user_id), recent_categories
        )
        eligible_offers = [
            (offer["campaign_id"], offer["creative_id"], offer["bid"])
            for offer in expected["final"]
        ]
        assert (actual[0], actual[1], actual[4]) == (
            slot["record_id"],
            expected["nbr"],
            expected["winner"].get("bid"),
        )
        assert actual[2:] in (eligible_offers or [(None, None, None)])


def test_shortlist_tie_breaking_matches_full_auction(spark, tmp_path):
    tied_inventory = inventory(*((f"c{i}", "X", "2", 1) for i in range(10)))
    tied_inventory["creatives"].append(("c0-second", "c0", 300, 250, ""))
    data_dir = write_tables(
        tmp_path, **tied_inventory, bid_requests=[make_request(i) for i in range(2_200)]
    )

    result_df = auctions.auction_large_inventory(spark, data_dir)

    assert collect_rows(result_df) == collect_rows(
        auctions.auction_stateless(spark, data_dir), *result_df.columns
    )
    wins = [
        count
        for (count,) in collect_rows(
            result_df.groupBy("winner_creative_id").count(), "count"
        )
    ]
    assert wins == pytest.approx([200] * 11, abs=4 * math.sqrt(200))


def test_large_tie_is_broken_uniformly_without_full_scan_per_slot(
    spark, tmp_path, monkeypatch
):
    categories = ["rare", *["some"] * 9, *["most"] * 90]
    tied_inventory = inventory(
        *((f"c{i}", category, "2", 1) for i, category in enumerate(categories))
    )
    requests = [make_request(i, bcat=["most"]) for i in range(2_000)]
    requests += [make_request(-1 - i // 2, bcat=["most", "some"]) for i in range(40)]
    data_dir = write_tables(tmp_path, **tied_inventory, bid_requests=requests)
    full_scan_counts = []
    original_run = Auction.run

    def run_spy(auction, slots, **summaries):
        decisions_df = original_run(auction, slots, **summaries)
        full_scan_counts.append(decisions_df.filter("candidates_initial = 100").count())
        return decisions_df

    monkeypatch.setattr(Auction, "run", run_spy)
    result_df = auctions.auction_large_inventory(spark, data_dir)

    assert sum(full_scan_counts) < 100
    assert (
        collect_rows(
            result_df.filter("record_id < 0"), "winner_campaign_id", "winner_price"
        )
        == [("c0", 2.0)] * 40
    )
    wins = dict(
        collect_rows(
            result_df.filter("record_id >= 0").groupBy("winner_campaign_id").count()
        )
    )
    assert wins == pytest.approx(
        {f"c{i}": 200 for i in range(10)}, abs=4 * math.sqrt(200)
    )
    assert sum(wins.values()) == 2_000


def test_shortlist_respects_depth_and_expands_for_unresolved_slots(spark, tmp_path):
    campaign_ids = [f"c{bid}" for bid in range(1, 41)]
    domains = [f"{campaign_id}.example" for campaign_id in campaign_ids]
    requests = [
        make_request(1),
        make_request(2, badv=domains[1:]),
        make_request(3, badv=domains),
        make_request(4, badv=domains[2:], floor=2.5),
        make_request(5, user="capped"),
        make_request(6, user="capped", badv=domains[:1]),
    ]
    data_dir = write_tables(
        tmp_path,
        **inventory(
            *((campaign_id, "X", campaign_id[1:], 1) for campaign_id in campaign_ids)
        ),
        bid_requests=requests,
        state_entries=[
            (f"freq:capped:{campaign_id}", "1") for campaign_id in campaign_ids[1:]
        ],
    )
    offers_df = read_inventory(spark, data_dir).offers()

    assert collect_rows(build_shortlist(offers_df, 2), "bid_price", "campaign_id") == [
        (38.0, None),
        (39.0, "c39"),
        (40.0, "c40"),
    ]
    winners_df = find_winners(
        read_slots(spark, data_dir), offers_df, read_state(spark, data_dir), depth=5
    )
    assert collect_rows(winners_df, "record_id", "nbr", "winner_campaign_id") == [
        (1, None, "c40"),
        (2, None, "c1"),
        (3, 201, None),
        (4, 203, None),
        (5, None, "c1"),
        (6, 202, None),
    ]
