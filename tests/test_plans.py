"""Skew-resistant query plans match their standard Spark equivalents and distribute hot keys across tasks."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
)

from bidloom import settings
from bidloom.jobs.catalog import JOBS
from bidloom.jobs.common import read_inventory, read_slots_without_state
from bidloom.operators.auction.core import Auction
from bidloom.operators.telemetry.series import SERIES_KEYS, compute_counter_rates
from bidloom.plans.intervals import (
    POINTS_PER_BLOCK,
    aggregate_valid_at,
    group_into_blocks,
)
from bidloom.plans.records import deduplicate_within_partitions
from bidloom.plans.running import (
    with_running_aggregates,
    with_global_running_aggregates,
    with_row_number,
    with_trailing_sum,
)
from bidloom.plans.skew import lookup_join
from tests.comparison import collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which key 0 has a third of the rows and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 97 END AS key"
    return spark.range(3_000).selectExpr(
        "id AS record_id",
        key_expr,
        "id * 7 - 9000 AS time",
        "nullif(id % 5, 0) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(60).selectExpr("id % 50 AS key", "id AS found")
    assert collect_rows(lookup_join(skewed, lookup_df, ["key"], how)) == collect_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_tasks(
    spark, skewed, as_if_huge, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = lookup_join(
        skewed, spark.range(97).selectExpr("id AS key", "id AS found"), ["key"]
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("found").alias("rows")
    )
    assert max(collect_rows(partition_sizes_df, "rows"))[0] < 3_000 / 4


def test_deduplication_keeps_every_record_with_at_most_one_copy_per_partition(spark):
    input_df = spark.range(0, 3_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) AS record_id", "string(record_id) AS text"
    )
    deduplicated_df = deduplicate_within_partitions(input_df, ["record_id"])
    assert collect_rows(deduplicated_df.distinct()) == collect_rows(input_df.distinct())
    assert deduplicated_df.filter("record_id = 0").count() == 4


def test_blockwise_running_aggregates_match_window_aggregates(skewed):
    value = col("value")
    preceding_window = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    per_key_df = with_running_aggregates(
        skewed, ["key"], ["time"], floor(col("time") / 500), total=(F.sum, value)
    )
    assert collect_rows(per_key_df) == collect_rows(
        skewed.withColumn(
            "total", F.sum(value).over(preceding_window.partitionBy("key"))
        )
    )
    global_df = with_global_running_aggregates(
        skewed, ["time"], total=(F.sum, value), least=(F.min, value)
    )
    assert collect_rows(global_df) == collect_rows(
        skewed.select(
            "*",
            F.sum(value).over(preceding_window),
            F.min(value).over(preceding_window),
        )
    )


def test_row_number_matches_window_and_splits_hot_key_with_tied_timestamps(
    skewed, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tied_df = skewed.withColumn("time", lit(0))
    order_cols = ["time", "record_id"]
    numbered_df = with_row_number(tied_df, ["key"], order_cols, "place")
    assert collect_rows(numbered_df) == collect_rows(
        tied_df.select(
            "*", row_number().over(Window.partitionBy("key").orderBy(*order_cols))
        )
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id, _ in collect_rows(
                    numbered_df, "key", "spark_partition_id()", "place"
                )
                if key == 0
            }
        )
        > 1
    )


def test_trailing_sum_matches_range_frame(skewed):
    non_null_df = skewed.dropna(subset="value")
    window = Window.partitionBy("key").orderBy("time").rangeBetween(-209, 0)
    actual_df = with_trailing_sum(non_null_df, ["key"], "time", "value", 210, "total")
    assert collect_rows(actual_df) == collect_rows(
        non_null_df.select("*", F.sum("value").over(window))
    )


@pytest.mark.parametrize("scrapes", [3_000, 9_000])
def test_counter_rate_partition_size_stays_bounded_as_input_grows(
    spark, configure, scrapes
):
    label_exprs = [f"'calls_count' AS {name}" for name in SERIES_KEYS]
    samples_df = spark.range(scrapes).selectExpr(
        *label_exprs, "id * 15000 AS ts_millis", "double(id % 70) AS reading"
    )
    expected = collect_rows(compute_counter_rates(samples_df))
    configure(settings.SMALL_INPUT_BYTES.key, 0)
    configure(settings.TASK_ROWS.key, 250)

    actual_df = compute_counter_rates(
        samples_df.union(samples_df.filter("reading = 7"))
    )

    assert collect_rows(actual_df) == expected
    partition_sizes_df = actual_df.groupBy(spark_partition_id()).agg(
        count("rate_per_second").alias("rows")
    )
    assert max(collect_rows(partition_sizes_df, "rows"))[0] <= 250


def test_points_match_covering_intervals_of_any_length_exactly_once(spark, skewed):
    points_df = skewed.select("key", "time")
    intervals_df = spark.range(400).selectExpr(
        "id % 4 AS key",
        "id * 91 - 16000 AS valid_from_ms",
        "valid_from_ms + 7 * shiftleft(1L, int(nullif(id % 15, 0))) AS valid_to_ms",
    )
    range_join_df = points_df.join(intervals_df, "key").filter(
        "valid_from_ms <= time AND (valid_to_ms IS NULL OR time < valid_to_ms)"
    )
    interval_starts = sort_array(collect_list("valid_from_ms"))
    actual_df = aggregate_valid_at(
        points_df, intervals_df, ["key"], "time", interval_starts
    )
    assert collect_rows(actual_df) == collect_rows(
        range_join_df.groupBy("key", "time").agg(interval_starts)
    )


def test_outlier_timestamp_does_not_enlarge_hot_key_blocks(spark):
    points_df = spark.range(5_000).selectExpr(
        "'busy' AS key", "if(id = 0, 0, 1700000000000 + id) AS time"
    )
    intervals_df = points_df.selectExpr(
        "key", "time AS valid_from_ms", "time + 2 AS valid_to_ms"
    )
    blocks_df = group_into_blocks(points_df, intervals_df, ["key"], "time")
    assert collect_rows(blocks_df, "max(size(points))", "max(size(intervals))") == [
        (POINTS_PER_BLOCK, POINTS_PER_BLOCK + 1)
    ]


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    request_schema = re.search(
        r"ReadSchema: .*imp:.*",
        explain_plan(JOBS["auction_stateless"](spark, sample_dir), capsys),
    )[0]
    assert "bidfloor" in request_schema and not re.search(
        "device|site|tagid|gender|bapp", request_schema
    )
    heap_panel_plan = explain_plan(
        JOBS["dashboard_heap_panel"](spark, sample_dir), capsys
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(metric,memory_used_bytes\)", heap_panel_plan
    )


def test_inventory_above_size_limits_is_paged_and_not_broadcast(
    spark, sample_dir, configure
):
    def get_layout():
        offer_index = Auction(read_inventory(spark, sample_dir).offers()).shelves
        return offer_index.paged, offer_index.broadcast

    configure(settings.TINY_INVENTORY_BYTES.key, 0)
    assert get_layout() == (False, True)
    configure(settings.OFFERS_PER_PAGE.key, 10)
    configure(settings.BROADCAST_INVENTORY_BYTES.key, 1_000)
    assert get_layout() == (True, False)


@pytest.mark.parametrize("method", ["run", "trace"])
def test_slot_shuffles_exclude_offer_columns(
    spark, sample_dir, as_if_huge, capsys, method
):
    auction = Auction(read_inventory(spark, sample_dir).offers())
    plan = explain_plan(
        getattr(auction, method)(read_slots_without_state(spark, sample_dir)), capsys
    )
    slot_shuffles = [
        columns
        for columns in re.findall(r"\d\) Exchange\nInput.*", plan)
        if "record_id" in columns
    ]
    assert (
        auction.shelves.paged
        and slot_shuffles
        and not any("offer_" in columns for columns in slot_shuffles)
    )
