"""Test Poisson resampling: the distribution, source proportions and output order."""

import math
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bidloom.llm import jobs
from bidloom.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tests.comparison import collect_rows
from tests.llm.corpus import assert_native_plan, documents, make_df


@pytest.fixture(scope="module")
def uneven(spark):
    """Build a skewed corpus whose three sources (one null) hold 60%, 30% and 10% of the text."""
    source_expr = (
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'same text' AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)
            if mean
            else 0
        )

    cases = [
        (mean, p)
        for mean in (0.0, 1e-4, 0.3, 1.0, 80.0, 5e3)
        for p in (1e-12, 0.01, 0.4, 0.75, 0.99999)
    ]
    result_df = make_df(spark, "mean double, at double", cases).withColumn(
        "k", poisson_quantile(col("mean"), col("at"))
    )
    assert collect_rows(result_df) == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_downsamples_and_upsamples_sources_to_target_weights(uneven, as_if_huge):
    mixed_df = mix_sources(uneven, {"web": 1, None: 3, "absent": 9}, epochs=2)
    assert dict(collect_rows(mixed_df.groupBy("source").count())) == pytest.approx(
        {"web": 10_000, None: 30_000}, rel=0.03
    )
    copy_counts_df = (
        mixed_df.filter("source IS NULL")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n"), F.max("copy").alias("last"))
    )
    assert collect_rows(copy_counts_df, "variance(n)", "every(last = n - 1)") == [
        (pytest.approx(15, rel=0.1), True)
    ]


def test_order_is_shuffled_across_sources_and_depends_only_on_seed(uneven):
    mixed_rows = mix_sources(uneven, exponent=0).collect()
    assert mixed_rows == mix_sources(uneven.repartition(3), exponent=0).collect()
    assert mixed_rows != mix_sources(uneven, exponent=0, seed=1).collect()
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert sum(row.source is None for row in mixed_rows[:1_500]) == pytest.approx(
        500, rel=0.15
    )


def test_upsamples_tiny_source_thousands_of_times(uneven):
    docs = uneven.withColumn("source", expr("if(doc_id = 0, 'tiny', 'rest')"))
    copy_indices = collect_rows(
        mix_sources(docs, exponent=0).filter("source = 'tiny'"), "copy"
    )
    assert copy_indices == [(i,) for i in range(len(copy_indices))] and len(
        copy_indices
    ) == pytest.approx(10_000, rel=0.04)


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            (None, None),
            (1, "", None, "a"),
            (1, "", None, "a"),
            (2, "é" * 1_000_000, None, "b"),
        ],
    )
    assert collect_rows(
        repetition_rates(docs, exponent=1), "source", "size", "round(rate, 9)"
    ) == [
        (None, 1, 1),
        ("a", 2, 1),
        ("b", 2_000_001, 1),
    ]
    mixed_df = mix_sources(docs, exponent=1, epochs=9)
    counts = dict(collect_rows(mixed_df.groupBy("doc_id").count()))
    assert counts.keys() == {None, 1, 2} and counts[1] % 2 == 0
    assert sorted(mixed_df.columns) == sorted([*docs.columns, "shuffle_key"])
    assert mix_sources(docs, {}).isEmpty() and mix_sources(docs, {"a": 0}).isEmpty()


def test_job_uses_native_plan(spark, sample_dir, capsys):
    assert_native_plan(jobs.source_mix(spark, sample_dir), capsys)
