"""Tests for key distribution, rebalancing and slot assignment in hierarchical hash sharding."""

import zlib
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from bidloom.llm import jobs
from bidloom.llm.sharding import (
    Shard,
    assign_shards,
    shard_placement,
    uniform_topology,
    write_shards,
)
from tests.comparison import collect_rows
from tests.llm.corpus import documents, write_corpus

NUM_KEYS = 30_000


def count_shard_moves(spark, old_topology, new_topology):
    shard_cols = (
        shard_placement(topology, col("id"))["shard"]
        for topology in (old_topology, new_topology)
    )
    return {
        (old, new): count
        for old, new, count in collect_rows(
            spark.range(NUM_KEYS).groupBy(*shard_cols).count()
        )
        if old != new
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_specs = [
        ("a", "x", 0, 1),
        ("a", "x", 1, 2),
        ("a", "y", 2, 3),
        ("b", "x", 7, 4),
        ("c", "x", 9, 0),
    ]
    topology = [Shard(*spec) for spec in shard_specs]
    counts = dict(
        collect_rows(
            assign_shards(spark.range(NUM_KEYS), topology, row_id="id")
            .groupBy("shard")
            .count()
        )
    )
    assert counts == pytest.approx({0: 3_000, 1: 6_000, 2: 9_000, 7: 12_000}, rel=0.05)


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    move_counts = count_shard_moves(spark, uniform_topology(40), uniform_topology(41))
    assert {new for _, new in move_counts} == {40} and sum(
        move_counts.values()
    ) == pytest.approx(NUM_KEYS / 41, rel=0.15)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    original = uniform_topology(40)
    reweighted = [
        replace(original[0], weight=1.5),
        replace(original[1], weight=0.5),
        *original[2:],
    ]
    assert {
        shard
        for move in count_shard_moves(spark, original, reweighted)
        for shard in move
    } == set(range(5))
    for old, new in count_shard_moves(
        spark, original, [replace(original[0], weight=3.0), *original[1:]]
    ):
        assert new == 0 or (new < 5 <= old) or (new < 20 <= old)


def test_slots_are_contiguous_and_written_in_order_with_null_and_duplicate_keys(
    spark, tmp_path
):
    docs_df = documents(
        spark,
        [*((doc_id, "text") for doc_id in range(300)), *[(7, None), (None, "")] * 2],
    )
    sharded_df = assign_shards(docs_df, uniform_topology(3, 1, 2))
    assert sharded_df.columns.count("shard") == 1 and collect_rows(
        sharded_df, "doc_id", "`a.b`"
    ) == collect_rows(docs_df, "doc_id", "`a.b`")

    write_shards(sharded_df.drop("a.b"), str(tmp_path))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"*/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


@pytest.mark.parametrize("doc_id", ["id", "bigint(NULL)"])
def test_hot_key_maps_to_one_shard_but_multiple_partitions(spark, configure, doc_id):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = spark.range(2_000).selectExpr(
        f"{doc_id} AS doc_id", "'one site' AS site", "map('page', id) AS tags"
    )
    sharded_df = assign_shards(pages_df, uniform_topology(40), key="site").withColumn(
        "task", spark_partition_id()
    )
    stats = collect_rows(
        sharded_df,
        "count(DISTINCT shard)",
        "count(DISTINCT slot)",
        "max(slot)",
        "count(DISTINCT task) > 4",
    )
    assert stats == [(1, 2_000, 1_999, True)]


def test_rejects_invalid_topologies(spark):
    for topology in (
        [],
        [Shard("a", "x", 0, -1)],
        [Shard("a", "x", 0), Shard("b", "x", 0)],
    ):
        with pytest.raises(ValueError, match="must be"):
            shard_placement(topology, col("id"))


def test_job_reports_metadata_for_each_record(spark, tmp_path):
    long_text = "é" * 3_000_000
    result_df = jobs.document_shards(
        spark, write_corpus(tmp_path, documents=[(1, None), (2, ""), (3, long_text)])
    )
    assert collect_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard IN (shard, 40)"
    ) == [
        (1, 16, 0, "key", True),
        (2, 16, 0, "key", True),
        (3, 6_000_016, zlib.crc32(long_text.encode()), "key", True),
    ]
