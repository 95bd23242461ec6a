"""Every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from bidloom.jobs import sql
from bidloom.jobs.catalog import JOBS
from tests.builders import make_impression, inventory, write_tables
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sql.load(name), sample_dir)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, awkward_dir, as_if_huge, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), sql.load(name), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "cap_overshoot",
        "separation_violations",
        "stream_cap_reached",
        "stream_lost_events",
    ],
)
def test_matches_sql_on_hot_user_with_tied_timestamps_and_high_cap(
    spark, tmp_path, as_if_huge, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    impressions = [
        make_impression(i, 5_000 * (i % 2), campaign="c" if i % 7 else "d")
        for i in range(3_000)
    ]
    fills = [
        (i, i, "r", "u", "1", 4_000, "FILLED", "c" if i % 3 else None, 1.0)
        for i in range(300)
    ]
    inventory_tables = inventory(("c", "X", "1", 2_000), ("d", "X", "1", 2))
    data_dir = write_tables(
        tmp_path,
        **inventory_tables,
        impressions=impressions + impressions[::5],
        auction_results=fills,
    )
    assert_matches_sql(JOBS[name](spark, data_dir), sql.load(name), data_dir)
