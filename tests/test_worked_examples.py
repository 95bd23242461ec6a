"""Tests for reports and dashboards, using small synthetic inputs and hand-computed expected values."""

import pytest

from bidloom.functions.clock import DAY_MS, HOUR_MS
from bidloom.jobs.catalog import JOBS
from tests.builders import make_impression, inventory, make_request, write_tables
from tests.comparison import collect_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def span(trace_id, span_id, name, duration_us, outcome=None, parent=None, start_us=0):
    return (trace_id, span_id, parent, "bidder", name, start_us, duration_us, outcome)


def result(record_id, ts_millis=0, price=None, request_id="r", campaign="c"):
    outcome = (
        ("NO_FILL_FLOOR", None, None) if price is None else ("FILLED", campaign, price)
    )
    return (
        record_id,
        record_id,
        request_id,
        "u",
        "1",
        ts_millis,
        *outcome,
        4,
        3,
        2,
        int(price is not None),
    )


def sample(
    ts_millis,
    reading,
    metric="candidates_surviving_count",
    tag="floor",
    le=None,
    area=None,
    instance="a",
):
    return (instance, "bidder", metric, tag, area, le, ts_millis, reading)


def test_lookup_budget_applies_to_client_spans_with_or_without_server_span(run):
    spans = [
        span("fast", 1, "lookup.client", 2_000, "ok"),
        span("refused", 1, "lookup.client", 500, "error"),
        span("no server span", 1, "lookup.client", 8_100, "timeout"),
        span("slow", 1, "lookup.client", 8_100, "timeout"),
        span("slow", 2, "lookup.server", 20_000, parent=1),
    ]
    sweep_df = run("lookup_budget_sweep", trace_spans=spans * 2)
    assert collect_rows(
        sweep_df,
        "budget_ms",
        "lookups",
        "errors",
        "over_budget",
        "unknown",
        "4 * avg_wait_us",
    ) == [
        (1, 4, 1, 3, 0, 3_500),
        (2, 4, 1, 2, 0, 6_500),
        (4, 4, 1, 2, 0, 10_500),
        (8, 4, 1, 2, 0, 18_500),
        (16, 4, 1, 1, 1, 34_500),
        (32, 4, 1, 0, 1, 54_500),
    ]


def test_capacity_report_groups_requests_by_per_minute_load_and_worst_lookup_outcome(
    run,
):
    spans = [
        span("a", 1, "request", 5_000, "filled"),
        span("a", 2, "lookup.client", 1),
        span("b", 1, "request", 15_000, "error"),
        span("b", 2, "lookup.client", 1, "ok"),
        span("c", 1, "request", 31_000),
        span("c", 2, "lookup.client", 1, "ok"),
        span("c", 3, "lookup.client", 1, "timeout"),
        span("quiet", 1, "request", 7, start_us=60_000_000),
    ]
    results = [result(record_id) for record_id in (1, 2, 3, 3)]
    assert collect_rows(
        run("load_capacity_report", trace_spans=spans, auction_results=results)
    ) == [
        (0, "none", 1, 1, 0, 0, 0, 0, 0, 7.0),
        (2, "failed", 1, 1, 0, 0, 1, 1, 1, 31_000.0),
        (2, "ok", 2, 1, 1, 1, 1, 0, 0, 14_900.0),
    ]


def test_extra_spend_excludes_first_fill_of_retried_request(run):
    retried_results = [
        result(1, 9, 2_000.0),
        result(2, 5, 7_000.0, campaign="d"),
        result(3, 0),
        result(4, 9, 1_000.0),
    ]
    other_results = [result(5, request_id="redelivered")] * 2 + [
        result(record_id, request_id="unfilled") for record_id in (6, 7)
    ]
    assert collect_rows(
        run("retry_double_serves", auction_results=retried_results + other_results)
    ) == [
        ("r", "u", "1", 4, 0, 9, 3, 2, 2, 3.0),
        ("unfilled", "u", "1", 2, 0, 0, 0, 0, None, 0.0),
    ]


def test_impression_is_counted_when_later_events_trigger_its_window(run):
    arrivals = [
        (1_000, 1_000),
        (14_000, 13_000),
        (15_000, 9_000),
        (16_000, 14_000),
        (17_000, 9_000),
    ]
    impressions = [
        (i, arrived_ms, *make_impression(i, ts_millis)[2:])
        for i, (arrived_ms, ts_millis) in enumerate(arrivals)
    ]
    assert collect_rows(run("counter_freshness", impressions=impressions)) == [
        (0, 2, 1, 2, 1, 9_500.0, 13_000)
    ]


def test_lateness_audit_reports_double_counting_from_late_window_firing(run):
    impressions = [
        *(make_impression(i, i) for i in range(5)),
        make_impression(5, 12_000, "other"),
        make_impression(6, 9),
    ]
    audit_df = run("impression_lateness_audit", impressions=impressions)
    assert collect_rows(audit_df, "on_time", "late", "dropped", "refired_total") == [
        (5, 1, 0, 11)
    ]


def test_counter_rates_treats_decrease_as_reset(run):
    samples = [
        sample(i * 5_000, reading) for i, reading in enumerate([10.0, 20.0, 5.0, 15.0])
    ]
    rate_rows = collect_rows(
        run("counter_rates", metric_samples=samples), "ts_millis", "increase"
    )
    assert [increase for _, increase in rate_rows if increase is not None] == [
        10.0,
        5.0,
        10.0,
    ]


def test_funnel_panel_divides_sum_increase_by_count_increase_over_trailing_minute(run):
    count_samples = [sample(0, 10.0), sample(5_000, 14.0), sample(10_000, 15.0)]
    sum_samples = [
        sample(ts_millis, reading, "candidates_surviving_sum")
        for ts_millis, reading in ((0, 100.0), (5_000, 110.0))
    ]
    panel_rows = collect_rows(
        run("dashboard_funnel_panel", metric_samples=count_samples + sum_samples).drop(
            "instance", "stage"
        )
    )
    assert panel_rows == [
        (5_000, 4, 2.5),
        *((step_ms, 5, 2) for step_ms in range(10_000, 65_000, 5_000)),
        (65_000, 1, None),
    ]


def test_latency_quantiles_are_interpolated_from_buckets_merged_across_instances(run):
    cumulative_counts = {
        "a": {"0.5": 10.0, "1.0": 48.0, "+Inf": 50.0},
        "b": {"5.0E-1": 8.0, "1": 50.0, "+Inf": 50.0},
    }
    samples = [
        sample(
            ts_millis,
            count * bool(ts_millis),
            "request_duration_seconds_bucket",
            le=le,
            instance=instance,
        )
        for instance, buckets in cumulative_counts.items()
        for le, count in buckets.items()
        for ts_millis in (0, 5_000)
    ]
    panel_df = run("dashboard_latency_panels", metric_samples=samples)
    assert (
        collect_rows(panel_df, "calls", "p50", "p95", "p99")
        == [pytest.approx((100, 0.7, 0.98125, 1))] * 12
    )


def test_heap_reading_is_forward_filled_for_five_minutes_or_until_stale(run):
    readings = [
        ("a", 1, 30.0, "heap"),
        ("b", 5_000, 4.0, "heap"),
        ("b", 9_000, None, "heap"),
        ("a", 1, 9.0, "nonheap"),
    ]
    samples = [
        sample(ts_millis, used_bytes, "memory_used_bytes", area=area, instance=instance)
        for instance, ts_millis, used_bytes, area in readings
    ]
    panel_rows = collect_rows(
        run("dashboard_heap_panel", metric_samples=samples),
        "step_ms",
        "series_count",
        "heap_bytes",
    )
    assert panel_rows == [
        (5_000, 2, 34),
        *((step_ms, 1, 30) for step_ms in range(10_000, 305_000, 5_000)),
    ]


def test_snapshot_age_decrease_counts_as_reload(run):
    age_samples = [
        sample(ts_millis, age, "snapshot_age_seconds")
        for ts_millis, age in enumerate([50.0, 60.0, 2.0, None, 7.0, None])
    ]
    gauges_df = run(
        "snapshot_gauges",
        metric_samples=[*age_samples, sample(1, 180.0, "snapshot_size")],
    )
    assert collect_rows(gauges_df) == [("a", 4, 180, 7, 60, 1)]


def test_trace_reports_compute_span_self_time_and_paths_from_root(run):
    spans = [
        span("t", 1, "request", 100),
        span("t", 2, "rule", 30, parent=1, start_us=10),
        span("t", 3, "rule", 200, parent=1, start_us=30),
        span("t", 4, "lookup", 10, parent=2, start_us=5),
        span("t", 5, "orphan", 7, parent=99),
    ]
    assert collect_rows(run("span_self_time", trace_spans=spans).drop("service")) == [
        ("lookup", 1, 10, 10, 10),
        ("orphan", 1, 7, 7, 7),
        ("request", 1, 100, 10, 10),
        ("rule", 2, 230, 225, 200),
    ]
    assert collect_rows(
        run("trace_tree_paths", trace_spans=spans).filter("span_id > 3")
    ) == [
        ("t", 4, True, 2, "request/rule/lookup", 5),
        ("t", 5, False, None, None, None),
    ]


def test_outage_requires_five_consecutive_failures(run):
    outcomes = [*["error"] * 4, None, "error", *["timeout"] * 4, "ok", *["error"] * 6]
    spans = [
        span(f"t{i}", 1, "lookup.client", 1, outcome, start_us=i)
        for i, outcome in enumerate(outcomes)
    ]
    assert collect_rows(run("lookup_outage_episodes", trace_spans=spans)) == [
        (1, 5, 9, 4, 1, 10),
        (2, 11, 16, 0, 6, None),
    ]


def test_latency_reports_compute_quantiles_histogram_and_linear_regression(run):
    spans = [
        (*span(f"t{i}", 1, "request", 1_000 + 4_000 * i), None, None, i)
        for i in range(3)
    ]
    quantiles_df = run("request_latency_quantiles", trace_spans=spans).drop(
        "event_date", "outcome"
    )
    assert collect_rows(quantiles_df) == [
        (3, 5_000, pytest.approx(8_600), pytest.approx(8_920), True)
    ]
    buckets = dict(
        collect_rows(
            run("latency_histogram_build", trace_spans=spans), "le", "cumulative_count"
        )
    )
    assert [buckets[le] for le in ("1", "5", "10", "+Inf")] == [1, 2, 3, 3]
    assert collect_rows(run("stage_cost_regression", trace_spans=spans)) == [
        ("request", 3, 1_000, 4_000, pytest.approx(1))
    ]


def test_auction_reports_compute_funnel_fill_rate_and_burst_metrics(run):
    burst_results = [result(i, price=1.0 if i < 5 else None) for i in range(20)]
    results = [*burst_results, burst_results[0], result(20, 60_000, 1.0)]
    funnel_df = (
        run("funnel_by_stage", auction_results=results)
        .filter("minute_ms = 0")
        .drop("minute_ms")
    )
    assert collect_rows(funnel_df) == [
        ("blocking", 20, 0, 3, 0.25),
        ("floor", 20, 15, 0.25, 0.875),
        ("freq+compsep", 20, 0, 2, pytest.approx(1 / 3)),
        ("initial", 20, 0, 4, None),
        ("selection", 5, 0, 1, 0),
    ]
    assert collect_rows(run("fill_rate_hourly", auction_results=results)) == [
        (0, 21, 6, 0, 0, 15, 0, 0, 6 / 21)
    ]
    assert collect_rows(
        run("fill_under_burst", auction_results=results).drop("event_date")
    ) == [(1, 20, 1, 0.25, 1, 20)]


def test_impression_reports_roll_up_revenue_and_classify_cap_and_separation_violations(
    run,
):
    impressions = [
        make_impression(1, 0),
        make_impression(2, 11_999),
        make_impression(3, 12_000),
        make_impression(4, 30_000, campaign="d"),
    ]
    tables = {
        **inventory(("c", "X", "9", 1), ("d", "X", "9", 1)),
        "impressions": impressions * 2,
    }
    revenue_df = run("revenue_rollup", **tables).filter("grain <> 'advertiser'")
    assert collect_rows(
        revenue_df, "grain", "campaign_id", "impressions", "round(revenue, 9)"
    ) == [
        ("campaign", "c", 3, 0.006),
        ("campaign", "d", 1, 0.002),
        ("category", None, 4, 0.008),
        ("total", None, 4, 0.008),
    ]
    overshoot_rows = collect_rows(
        run("cap_overshoot", **tables),
        "record_id",
        "run_position",
        "visible_count",
        "cause",
    )
    assert overshoot_rows == [(2, 2, 0, "lag"), (3, 3, 1, "not_enforced")]
    assert collect_rows(run("separation_violations", **tables).drop("event_date")) == [
        ("X", 4, 3, 2, 1)
    ]


def test_win_history_range_includes_lower_bound_and_orders_by_score_then_member(
    spark, tmp_path
):
    members = [("z", 100.0), ("b", 200.0), ("a", 200.0), ("x", 99.0)]
    data_dir = write_tables(
        tmp_path, state_entries=[("winhistory:u", None, None, members)]
    )
    actual = collect_rows(JOBS["win_history_range"](spark, data_dir, since_ms=100))
    assert actual == [("u", 1, "z", 100.0), ("u", 2, "a", 200.0), ("u", 3, "b", 200.0)]


def test_asof_state_is_visible_after_window_closes_and_outlives_sliding_window_state(
    run,
):
    timestamps = [11_999, 12_000, HOUR_MS + 10_000, DAY_MS + 12_000, DAY_MS + 12_001]
    tables = {
        **inventory(("c", "X", "5", 9), ("d", "Y", "3", 9)),
        "impressions": [make_impression(1, 0), make_impression(2, 9_999)],
        "bid_requests": [
            make_request(i, ts_millis) for i, ts_millis in enumerate(timestamps)
        ],
    }
    enriched_rows = collect_rows(
        run("enrichment_asof", **tables),
        "record_id",
        "freq_counts",
        "recent_categories",
    )
    assert [row[1:] for row in enriched_rows] == [
        ([], []),
        *[([("c", 2)], ["X"])] * 3,
        ([], ["X"]),
    ]
    for job_name, expected_winners in (
        ("auction_asof_replay", "cdddd"),
        ("auction_sliding_replay", "cdccc"),
    ):
        assert collect_rows(
            run(job_name, **tables), "record_id", "winner_campaign_id"
        ) == list(enumerate(expected_winners))
