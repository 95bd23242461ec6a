"""Sketches stay within their error bounds, and models beat their baselines on held-out data."""

import datetime

import numpy as np
import pandas as pd
import pytest

from bidloom.functions.clock import DAY_MS
from bidloom.jobs import models, reports, sql, telemetry
from bidloom.operators.models.fill_probability import FillModel
from bidloom.operators.models.zipf import fit_exponent
from bidloom.operators.reports.delivery import (
    estimate_reach_between,
    build_reach_sketches,
)
from bidloom.operators.reports.overlap import compute_audience_overlap
from bidloom.operators.reports.users import find_heavy_hitters
from bidloom.sources.inputs import read_table
from tests.builders import make_impression, read_stored_rows, write_tables
from tests.comparison import (
    assert_matches_sql,
    read_latest_commit,
    run_query,
    collect_rows,
)


def query_to_pandas(data_dir, statement):
    return pd.DataFrame(run_query(data_dir, statement))


@pytest.mark.parametrize("folder", ["week_dir", "awkward_dir"])
def test_reach_estimates_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_query(
        data_dir,
        """
        SELECT d.campaign_id, d.event_date, count(DISTINCT user_id) FILTER (i.event_date = d.event_date) AS on_date,
               count(DISTINCT user_id) AS in_week
        FROM (SELECT DISTINCT campaign_id, event_date FROM ${served}) d
        JOIN ${served} i ON i.campaign_id = d.campaign_id AND d.event_date - i.event_date BETWEEN 0 AND 6
        GROUP BY ALL ORDER BY ALL
        """,
    )
    for actual, expected in zip(
        collect_rows(reports.approx_campaign_reach(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == (expected["campaign_id"], expected["event_date"])
        assert actual[2:] == pytest.approx(
            (expected["on_date"], expected["in_week"]), rel=0.03
        )


def test_sketches_estimate_reach_for_arbitrary_date_range(spark):
    impressions_df = spark.range(300_000).selectExpr(
        "'c' AS campaign_id",
        "string(id % 150000) AS user_id",
        f"id div 100000 * {DAY_MS} AS ts_millis",
    )
    actual = estimate_reach_between(
        build_reach_sketches(impressions_df),
        datetime.date(1970, 1, 2),
        datetime.date(1970, 1, 3),
    ).first()
    assert actual.users == pytest.approx(150_000, rel=0.03)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = """
        CASE WHEN id % 1000 < 333 THEN '' WHEN id % 1000 < 338 THEN 'just hot'
             WHEN id % 1000 < 342 AND id > 1000 THEN 'just not' ELSE string(id) END AS user_id
    """
    actual = collect_rows(
        find_heavy_hitters(
            spark.range(0, 400_000, 1, 5).selectExpr(user_id_expr, "0L AS ts_millis")
        )
    )
    assert [(row[1], row[3]) for row in actual] == [
        ("", 400_000),
        ("just hot", 400_000),
    ]
    assert [row[2] for row in actual] == pytest.approx([133_200, 2_000], abs=400)


def test_latency_quantiles_are_observed_durations_within_rank_error(
    spark, awkward_dir, tmp_path
):
    extra_spans = [
        ("big", i, None, "bidder", "crowded", 0, i * 7_919 % 30_011)
        for i in range(60_000)
    ]
    data_dir = write_tables(
        tmp_path,
        trace_spans=[*read_stored_rows(awkward_dir, "trace_spans"), *extra_spans],
    )
    groups = run_query(
        data_dir,
        "SELECT hour_ms, span_name, outcome, list(duration_us) AS all FROM ${spans} GROUP BY 1, 2, 3",
    )
    durations = {
        (row["hour_ms"], row["span_name"], row["outcome"]): np.array(row["all"])
        for row in groups
    }

    actual = collect_rows(telemetry.approx_span_latency(spark, data_dir))

    assert len(actual) == len(durations)
    for row in actual:
        values = durations[row[:3]]
        assert row[3] == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.005
                <= quantile
                <= np.mean(values <= estimate) + 0.005
            )


def log_likelihood(counts, exponent):
    ranks = np.arange(1.0, len(counts) + 1)
    return -exponent * (counts @ np.log(ranks)) - counts.sum() * np.log(
        (ranks**-exponent).sum()
    )


def assert_maximizes_likelihood(counts, exponent):
    assert log_likelihood(counts, exponent) >= max(
        log_likelihood(counts, exponent + step) for step in (-1e-5, 1e-5)
    )


def test_zipf_exponent_maximizes_likelihood(spark, week_dir):
    daily_counts = run_query(
        week_dir,
        """
        SELECT event_date, list(auctions ORDER BY auctions DESC) AS counts
        FROM (SELECT event_date, count(*) AS auctions FROM ${results} WHERE user_id NOT IN ('', 'anonymous')
              GROUP BY event_date, user_id)
        GROUP BY event_date ORDER BY event_date
        """,
    )
    for actual, day in zip(
        collect_rows(models.user_zipf_fit(spark, week_dir)), daily_counts, strict=True
    ):
        assert actual[:3] == (day["event_date"], len(day["counts"]), sum(day["counts"]))
        assert_maximizes_likelihood(np.array(day["counts"]), actual[3])


def test_zipf_fit_handles_extreme_distributions(spark, tmp_path):
    auction_counts = np.array([900_000, 40, 2, 1])
    user_counts = np.array([1, 5_000, 300_000, 700_000])
    assert_maximizes_likelihood(
        np.repeat(auction_counts, user_counts),
        fit_exponent(auction_counts, user_counts),
    )
    assert fit_exponent(np.array([5_000, 1]), np.array([1, 1])) == 10

    events = [
        (0, "lone"),
        (0, "anonymous"),
        (DAY_MS, "a"),
        (DAY_MS, "b"),
        (2 * DAY_MS, ""),
    ]
    results = [
        {"record_id": i, "ts_millis": ts_millis, "user_id": user}
        for i, (ts_millis, user) in enumerate(events)
    ]
    actual_df = models.user_zipf_fit(
        spark, write_tables(tmp_path, auction_results=results)
    )
    assert collect_rows(actual_df, "users", "exponent") == [(1, None), (2, 0.0)]


def write_unfilled_holdout(week_dir, output_dir, holdout_days):
    results = read_stored_rows(week_dir, "auction_results")
    cutoff_ms = (
        max(row["ts_millis"] for row in results) // DAY_MS - holdout_days + 1
    ) * DAY_MS
    unfilled = {
        "outcome": "NO_FILL_FLOOR",
        "winner_price": None,
        "candidates_after_floor": 0,
    }
    return write_tables(
        output_dir,
        auction_results=[
            row | unfilled if row["ts_millis"] >= cutoff_ms else row for row in results
        ],
    )


def test_fill_model_beats_base_rate_without_label_leakage(
    spark, week_dir, tmp_path, out
):
    holdout_expr = "event_date >= max(event_date) OVER () - 1 AS held"
    labels = query_to_pandas(
        week_dir,
        f"SELECT record_id, is_fill, {holdout_expr} FROM ${{results}} ORDER BY record_id",
    )
    holdout = labels[labels.held]

    scored = (
        models.fill_probability_model(spark, week_dir, out)
        .orderBy("record_id")
        .toPandas()
    )

    assert list(zip(scored.record_id, scored.filled)) == list(
        zip(holdout.record_id, holdout.is_fill)
    )
    brier_scores = [
        ((prediction - scored.filled) ** 2).mean()
        for prediction in (scored.p_fill, labels[~labels.held].is_fill.mean())
    ]
    assert (
        scored.p_fill.between(0, 1).all() and brier_scores[0] <= 0.9 * brier_scores[1]
    )
    assert collect_rows(read_latest_commit(spark, f"{out}/held_out_errors"))[
        0
    ] == pytest.approx((len(holdout), *brier_scores))
    masked_scores_df = models.fill_probability_model(
        spark, write_unfilled_holdout(week_dir, tmp_path, 2)
    )
    assert np.allclose(
        masked_scores_df.orderBy("record_id").toPandas().p_fill,
        scored.p_fill,
        rtol=1e-12,
    )
    unseen_user_df = spark.sql(
        "SELECT 1L AS record_id, 'unseen' AS user_id, 12345 AS candidates_initial"
    )
    assert (
        0
        < FillModel.load(spark, f"{out}/fill_model")
        .score(unseen_user_df)
        .first()
        .p_fill
        < 1
    )


def test_forecast_beats_mean_baseline_without_holdout_leakage(
    spark, week_dir, tmp_path
):
    count_exprs = "count(*) AS auctions, count(*) FILTER (is_fill) AS fills"
    hourly_counts = query_to_pandas(
        week_dir,
        f"SELECT event_date, hour_ms, {count_exprs} FROM ${{results}} GROUP BY ALL",
    )
    history = hourly_counts[hourly_counts.event_date < hourly_counts.event_date.max()]

    forecast = (
        models.hourly_traffic_forecast(spark, week_dir).orderBy("hour_ms").toPandas()
    )

    assert (
        len(forecast) == 24
        and forecast.forecast_fills.between(0, forecast.forecast_auctions).all()
    )
    for metric in ("auctions", "fills"):
        assert list(forecast[metric]) == list(
            hourly_counts.set_index("hour_ms")[metric].reindex(
                forecast.hour_ms, fill_value=0
            )
        )
        baseline = history[metric].sum() / 24 / history.event_date.nunique()
        assert (
            forecast[metric] - forecast[f"forecast_{metric}"]
        ).abs().mean() <= 0.8 * (forecast[metric] - baseline).abs().mean()
    masked_forecast_df = models.hourly_traffic_forecast(
        spark, write_unfilled_holdout(week_dir, tmp_path, 1)
    )
    assert list(
        masked_forecast_df.orderBy("hour_ms").toPandas().forecast_fills
    ) == list(forecast.forecast_fills)


def test_segments_are_compact_and_centroid_distances_are_exact(spark, week_dir, out):
    served = query_to_pandas(
        week_dir,
        "SELECT user_id, category FROM ${served} WHERE user_id NOT IN ('', 'anonymous')",
    )
    counts = pd.crosstab(served.user_id, served.category)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    actual = (
        models.audience_segments(spark, week_dir, out)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )

    centroids = profiles.groupby(actual.segment).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert actual.impressions.equals(counts.sum(axis=1)) and list(
        centroids.index
    ) == list(range(6))
    assert np.allclose(
        actual.distance, squared_distances[np.arange(len(actual)), actual.segment]
    )
    assert np.mean(actual.distance <= squared_distances.min(axis=1) + 1e-12) >= 0.95
    assert (
        actual.distance.sum()
        <= 0.9 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    written = read_latest_commit(spark, f"{out}/segment_profiles").toPandas()
    assert np.allclose(
        written.pivot(index="segment", columns="category", values="mean_share").fillna(
            0
        ),
        centroids,
    )


def test_identical_profiles_share_segment_with_fewer_users_than_segments(
    spark, tmp_path
):
    served = [("a", "X"), ("b", "X"), ("b", "X"), ("c", ""), ("anonymous", "X")]
    impressions = [
        make_impression(i, 0, user, category=category)
        for i, (user, category) in enumerate(served)
    ]
    a, b, c = collect_rows(
        models.audience_segments(spark, write_tables(tmp_path, impressions=impressions))
    )
    assert a[2] == b[2] != c[2] and a[3] == b[3] == c[3] == 0


def run_segmentation(spark, data_dir, categories_by_user):
    served = [
        (f"user {user}", f"C{name}")
        for user, names in enumerate(categories_by_user)
        for name in names
    ]
    impressions = [
        make_impression(i, 0, user, category=category)
        for i, (user, category) in enumerate(served)
    ]
    return models.audience_segments(
        spark, write_tables(data_dir, impressions=impressions)
    ).toPandas()


def test_two_profiles_over_many_categories_produce_two_segments(spark, tmp_path):
    actual = run_segmentation(spark, tmp_path, [range(15), range(15, 30)] * 10)
    assert list(actual.segment.value_counts()) == [10, 10] and np.allclose(
        actual.distance, 0
    )


def test_segmentation_separates_users_by_rare_categories(spark, tmp_path):
    actual = run_segmentation(
        spark,
        tmp_path,
        [range(2_100)] * 40 + [[f"rare {i % 5}", f"own {i}"] for i in range(150)],
    )
    single_cluster_cost = 150 * 0.5 - (5 * 15**2 + 150 * 0.5**2) / 190
    assert (len(actual), actual.segment.nunique()) == (
        190,
        6,
    ) and actual.distance.sum() <= 0.9 * single_cluster_cost


def test_audience_overlap_handles_sparse_pairs_among_many_campaigns(spark):
    impressions_df = spark.range(40_000).selectExpr(
        "string(id div 4) AS user_id", "string(id % 5000) AS campaign_id"
    )
    assert collect_rows(
        compute_audience_overlap(impressions_df)
        .groupBy("shared_users", "jaccard")
        .count()
    ) == [(8, 1.0, 5_000 // 4 * 6)]


def test_audience_overlap_is_exact_across_column_tiles(spark, awkward_dir):
    overlap_df = compute_audience_overlap(
        read_table(spark, awkward_dir, "impressions"), tile_width=5
    )
    assert_matches_sql(overlap_df, sql.load("campaign_audience_overlap"), awkward_dir)
