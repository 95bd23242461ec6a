"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from bidloom.llm import fingerprints
from bidloom.llm.fingerprints import containment, jaccard_similarity, sketch
from bidloom.llm.tables import read_corpus
from tests.comparison import collect_rows
from tests.llm.corpus import assert_native_plan, documents, make_df


def span(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_sketch_pair(spark, text_a, text_b, **sketch_options):
    texts_df = make_df(spark, "a string, b string", [(text_a, text_b)])
    return texts_df.select(
        *(sketch(col(name), **sketch_options).alias(name) for name in "ab")
    )


def compute_similarities(sketches_df):
    a, b = col("a"), col("b")
    return tuple(
        sketches_df.select(
            containment(a, b), containment(b, a), jaccard_similarity(a, b)
        ).first()
    )


def test_similarities_are_exact_without_sampling(spark):
    assert compute_similarities(
        make_sketch_pair(spark, span(0, 14), span(4, 34).upper(), fraction=1)
    ) == (6 / 10, 6 / 26, 6 / 30)


def test_containment_detects_short_text_in_100x_longer_text(spark):
    a_in_b, _, jaccard = compute_similarities(
        make_sketch_pair(spark, span(198_500, 200_500), span(0, 200_000))
    )
    assert a_in_b == pytest.approx(0.75, abs=0.08) and jaccard < 0.01


def test_sketch_merge_downsampling_and_serialization_round_trip(spark):
    a, b = col("a"), col("b")
    full_sketch = make_sketch_pair(spark, span(0, 4_000), None).first().a
    assert len(full_sketch) == pytest.approx(500, rel=0.15)
    merged_df = make_sketch_pair(spark, span(0, 2_500), span(2_000, 4_000)).select(
        fingerprints.merge_sketches(a, b).alias("a")
    )
    round_tripped = fingerprints.deserialize_sketch(fingerprints.serialize_sketch(a))
    coarse_sketch = (
        make_sketch_pair(spark, span(0, 4_000), None, fraction=0.01).first().a
    )
    assert collect_rows(
        merged_df.select(a, round_tripped, fingerprints.downsample_sketch(a, 0.01))
    ) == [(full_sketch, full_sketch, coarse_sketch)]


def test_handles_blank_and_very_short_texts(spark):
    assert collect_rows(make_sketch_pair(spark, None, " \n", fraction=1)) == [([], [])]
    assert compute_similarities(make_sketch_pair(spark, None, "")) == (None, None, 1.0)
    assert compute_similarities(make_sketch_pair(spark, "", "word", fraction=1)) == (
        None,
        0.0,
        0.0,
    )
    assert compute_similarities(
        make_sketch_pair(spark, " Two\twords", "two words", fraction=1)
    ) == (1.0, 1.0, 1.0)


def test_jaccard_is_exact_for_short_and_repetitive_texts_at_default_fraction(spark):
    cases = [(f"a{i}", f"b{i}", 0.0) for i in range(20)]
    cases += [(f"a{i} " * 150, f"b{i} " * 150, 0.0) for i in range(20)]
    cases += [(span(i, i + 10), span(i + 2, i + 12), 0.5) for i in range(0, 400, 20)]
    a, b = sketch(col("a")), sketch(col("b"))
    pairs_df = make_df(spark, "a string, b string, jaccard double", cases)
    serialized, actual, expected = zip(
        *collect_rows(
            pairs_df.select(
                fingerprints.serialize_sketch(a), jaccard_similarity(a, b), "jaccard"
            ).toDF(*"xyz")
        )
    )
    assert actual == expected and len(set(serialized)) == len(cases)


def test_sketch_comparison_and_merge_use_lower_hash_limit(spark):
    a, b = col("a"), col("b")
    round_tripped = [
        fingerprints.deserialize_sketch(fingerprints.serialize_sketch(col(name))).alias(
            name
        )
        for name in "ab"
    ]
    mixed_limits_df = make_sketch_pair(spark, span(0, 104), span(0, 2_004)).select(
        *round_tripped
    )
    a_in_b, b_in_a, jaccard = compute_similarities(mixed_limits_df)
    assert a_in_b == 1.0 and b_in_a == jaccard == pytest.approx(0.05, abs=0.03)
    assert mixed_limits_df.select(fingerprints.merge_sketches(a, b) == b).first()[0]

    full_sketch = make_sketch_pair(spark, span(0, 200), None).first().a
    halves_df = make_sketch_pair(spark, span(0, 110), span(100, 200))
    assert len(full_sketch) == fingerprints.MIN_HASHES + 1
    assert (
        halves_df.select(
            fingerprints.downsample_sketch(fingerprints.merge_sketches(a, b), 0.125)
        ).first()[0]
        == full_sketch
    )


def test_collection_containment_uses_lowest_hash_limit(spark):
    def sketch_docs(*rows):
        return documents(spark, rows).withColumn("sketch", sketch(col("text")))

    docs = sketch_docs((1, span(0, 60)), (2, span(5_000, 5_060)))
    collection = sketch_docs((7, span(0, 2_000)), (8, "word"))
    assert collect_rows(fingerprints.containment_in_collection(docs, collection)) == [
        (1, 1.0),
        (2, 0.0),
    ]


def test_computes_containment_across_entire_collection(spark, as_if_huge):
    def sketch_docs(*rows):
        return documents(spark, rows).withColumn(
            "sketch", sketch(col("text"), width=1, fraction=1)
        )

    docs = sketch_docs(
        (1, span(0, 10)), (1, span(0, 10)), (2, None), (None, span(50, 60))
    )
    collection = sketch_docs((7, span(0, 3)), (8, span(2, 6)), (9, None))
    assert collect_rows(fingerprints.containment_in_collection(docs, collection)) == [
        (None, 0.0),
        (1, 0.6),
        (2, None),
    ]
    assert fingerprints.containment_in_collection(sketch_docs(), collection).isEmpty()


def test_sketch_uses_native_plan(spark, sample_dir, capsys):
    assert_native_plan(
        read_corpus(spark, sample_dir, "documents").select(sketch(col("text"))), capsys
    )
