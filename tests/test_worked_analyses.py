"""Tests for auction analyses and delivery reports, using small synthetic inputs and hand-computed expected values."""

import pytest

from bidloom.functions.clock import DAY_MS, HOUR_MS
from bidloom.jobs.catalog import JOBS
from tests.builders import (
    make_imp,
    make_impression,
    inventory,
    make_request,
    write_tables,
)
from tests.comparison import collect_rows

INVENTORY = inventory(("a", "X", "5", 1), ("b", "Y", "4", 9), ("c", "Z", "2", 9))

# Campaign "a" wins auction 1, and auction 4 because the state lookup fails open.
# Campaign "b" wins auction 2. Auction 3 has no bid.
FOUR_AUCTIONS = {
    **INVENTORY,
    "state_entries": [
        ("freq:capped:a", "1", DAY_MS),
        ("winhistory:seen", None, None, [("b:Y", 0.0)]),
    ],
    "bid_requests": [
        make_request(1, user="new"),
        make_request(2, user="capped"),
        make_request(3, user="seen", floor=3.0, bcat=["X"]),
        make_request(
            4,
            user="capped",
            enrich_ok=False,
            badv=["b.example", "b.example", "other.example", None],
        ),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def result(record_id, user_id, price=None):
    outcome = ("NO_FILL_FLOOR", None, None) if price is None else ("FILLED", "c", price)
    return (record_id, record_id, "r", user_id, "1", 0, *outcome)


def test_candidate_loss_reason_is_first_failed_rule_or_outbid(run):
    outcomes = collect_rows(
        run("auction_candidate_trace", **FOUR_AUCTIONS),
        "record_id",
        "campaign_id",
        "fate",
    )
    assert [outcome for *_, outcome in outcomes] == [
        *("top_bid", "outbid", "outbid"),
        *("capped", "top_bid", "outbid"),
        *("blocked_category", "separated", "below_floor"),
        *("top_bid", "blocked_domain", "outbid"),
    ]
    assert collect_rows(run("campaign_loss_reasons", **FOUR_AUCTIONS)) == [
        ("a", 4, 1, 1, 0, 0, 0, 2, None),
        ("b", 4, 1, 0, 1, 0, 1, 1, 1),
        ("c", 4, 0, 0, 0, 1, 3, 0, pytest.approx(8 / 3)),
    ]


def test_increasing_bid_clears_floor_then_ties_competing_bid(run):
    landscape_df = (
        run("campaign_bid_landscape", **FOUR_AUCTIONS)
        .filter("campaign_id = 'c'")
        .drop("campaign_id")
    )
    assert collect_rows(landscape_df) == [
        (50, 1, 3, 0, 0),
        (100, 2, 3, 0, 0),
        (125, 2.5, 3, 0, 0),
        (150, 3, 4, 1, 0),
        (200, 4, 4, 1, 1),
    ]


def test_halving_floor_fills_no_bid_auction(run):
    sensitivity_rows = collect_rows(
        run("floor_sensitivity", **FOUR_AUCTIONS),
        "floor_percent",
        "fill_rate",
        "round(revenue, 9)",
    )
    assert sensitivity_rows == [
        (0, 1, 0.016),
        (50, 1, 0.016),
        *((percent, 0.75, 0.014) for percent in (75, 100, 125, 150, 200)),
    ]


def test_yield_block_list_and_fail_open_reports_are_consistent(run):
    assert collect_rows(run("site_slot_yield", **FOUR_AUCTIONS)) == [
        (None, None, 4, 3, 0, 0, 0, 1, pytest.approx(0.014), 2)
    ]
    assert collect_rows(run("block_list_impact", **FOUR_AUCTIONS)) == [
        ("badv", "b.example", 1, 1, 0),
        ("badv", "other.example", 1, 0, 0),
        ("bcat", "X", 1, 1, 1),
    ]
    # If the state lookup had succeeded, "c" would win auction 4 because "a" is capped and "b" is blocked.
    assert collect_rows(run("fail_open_impact", **FOUR_AUCTIONS)) == [
        pytest.approx((0, 1, 1, 1, 0.005, 0.002, 1))
    ]


def test_secure_slot_rejects_http_creatives_after_floor_stage(run):
    creatives = [
        ("a-banner", "a", 300, 250, "<img src=HTTP://a.example>"),
        *INVENTORY["creatives"][1:],
    ]
    slots = [make_imp(secure=1), make_imp(secure=1, bidfloor=4.5), make_imp(secure=2)]
    requests = [make_request(i, imp=[slot]) for i, slot in enumerate(slots)]
    assert collect_rows(
        run(
            "auction_custom_stage",
            **{**INVENTORY, "creatives": creatives},
            bid_requests=requests,
        )
    ) == [
        (0, "FILLED", None, 3, 2, "b-banner", 4),
        (1, "NO_FILL_OTHER", 0, 1, 0, None, None),
        (2, "FILLED", None, 3, 3, "a-banner", 5),
    ]


def test_size_coverage_counts_additional_slots_as_unserved_demand(run):
    assert collect_rows(
        run(
            "size_coverage",
            **INVENTORY,
            bid_requests=[make_request(1, imp=[make_imp(), make_imp(250, 300)])],
        )
    ) == [
        (250, 300, 0, 1, 0, 0, 0, None),
        (300, 250, 1, 0, 3, 3, 3, 5),
    ]


def test_traffic_cube_distinguishes_null_country_from_grand_total(run):
    requests = [
        make_request(1, floor=2.0, id="r", device={"geo": {"country": "DE"}}),
        make_request(2, floor=-1.0, id="r"),
    ]
    cube_rows = collect_rows(run("request_traffic_cube", bid_requests=requests))
    assert len(cube_rows) == 12
    assert [row for row in cube_rows if row[0] in (3, 7)] == [
        (3, None, None, None, 1, 1, 1, 0),
        (3, "DE", None, None, 1, 1, 1, 2),
        (7, None, None, None, 2, 1, 1, 1),
    ]


def test_inventory_drift_detects_price_category_and_creative_mismatches(run):
    impressions = [
        make_impression(i, 0, campaign=campaign_id)
        for i, campaign_id in enumerate(["a", "c", "gone"])
    ]
    assert collect_rows(
        run("impression_inventory_drift", **INVENTORY, impressions=impressions * 2)
    ) == [
        ("a", "active", "a-owner", 1, 1, 0, 0),
        ("c", "active", "c-owner", 1, 0, 1, 0),
        ("gone", "unknown", None, 1, 0, 0, 1),
    ]


def test_recent_category_is_evicted_by_window_exactly_one_hour_later(run):
    wins = [(0, "c", "X"), (9_999, "d", "X"), (10_000, "e", "Y"), (HOUR_MS, "e", "Y")]
    impressions = [
        make_impression(i, ts_millis, "u", *winner_fields)
        for i, (ts_millis, *winner_fields) in enumerate(wins)
    ]
    assert collect_rows(
        run("recent_category_timeline", impressions=impressions).drop("user_id")
    ) == [
        (12_000, 22_000, ["X"], 2),
        (22_000, HOUR_MS + 12_000, ["X", "Y"], 3),
        (HOUR_MS + 12_000, None, ["Y"], 1),
    ]


def test_counters_expire_after_one_day_and_histories_never_expire(run):
    impressions = [
        make_impression(1, 0),
        make_impression(2, 0, campaign="d"),
        make_impression(3, HOUR_MS, "v"),
    ]
    assert collect_rows(run("live_counters_hourly", impressions=impressions)) == [
        (HOUR_MS, 2, 1, 1),
        *((hour * HOUR_MS, 3, 2, 2) for hour in range(2, 25)),
        (25 * HOUR_MS, 1, 1, 2),
    ]


def test_cap_utilization_counts_only_latest_run_of_unexpired_counters(run):
    earlier_events = [(0, "expired", "a"), (0, "back", "a")]
    recent_events = [
        (2 * DAY_MS, *user_campaign)
        for user_campaign in (
            ("back", "a"),
            ("over", "a"),
            ("over", "a"),
            ("under", "c"),
        )
    ]
    impressions = [
        make_impression(i, *event)
        for i, event in enumerate(earlier_events + recent_events)
    ]
    assert collect_rows(
        run("cap_utilization", **INVENTORY, impressions=impressions)
    ) == [
        ("a", 1, 2, 1, 1, 1),
        ("b", 9, 0, 0, 0, None),
        ("c", 9, 1, 0, 0, 0),
    ]


def test_impression_exactly_at_allowed_lateness_is_dropped(run):
    sweep_df = run(
        "lateness_allowance_sweep",
        impressions=[make_impression(1, 14_000, "v"), make_impression(2, 9_999)] * 2,
    )
    assert [row[1:] for row in collect_rows(sweep_df)] == [(2, 1, 0.5, 1)] * 3 + [
        (2, 0, 0, 0)
    ] * 3


def test_reconciliation_detects_per_user_mismatches_when_totals_match(run):
    results = [result(1, "u", 1_000.0), result(2, "u", 1_000.0), result(3, "v")]
    impressions = [make_impression(1, 0), make_impression(2, 0, "v")]
    reconciled_df = run(
        "result_impression_reconciliation",
        auction_results=results,
        impressions=impressions,
    )
    assert collect_rows(reconciled_df.drop("event_date")) == [
        ("c", 2, 2, 2, pytest.approx(0.004), 1, 1)
    ]


def test_returning_user_increases_frequency_but_not_reach(run):
    events = [(0, "u"), (0, "u"), (DAY_MS - 1, "v"), (DAY_MS, "u"), (DAY_MS, "w")]
    impressions = [make_impression(i, *event) for i, event in enumerate(events)] * 2
    assert [
        row[2:]
        for row in collect_rows(run("campaign_reach_daily", impressions=impressions))
    ] == [(3, 2, 2, 2), (2, 2, 1, 3)]
    assert collect_rows(run("frequency_distribution", impressions=impressions)) == [
        ("c", 1, 2, 3, 3),
        ("c", 3, 1, 1, 5),
    ]


def test_heavy_users_are_ranked_and_compared_to_interpolated_median(run):
    results = [
        result(i, user_id, None if i else 1.0) for i, user_id in enumerate("uuuuccba")
    ]
    assert collect_rows(run("heavy_user_report", auction_results=results * 2)) == [
        (1, "u", 4, 1, 0.5, 0.5, 4 / 1.5),
        (2, "c", 2, 0, 0.25, 0.75, 2 / 1.5),
        (3, "a", 1, 0, 0.125, 0.875, 1 / 1.5),
        (4, "b", 1, 0, 0.125, 1, 1 / 1.5),
    ]
