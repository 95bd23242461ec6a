"""Tests for co-training the quality classifier on synthetic clean prose and deliberately corrupted text."""

import pytest

from bidloom.llm import jobs
from bidloom.llm.quality import fit_quality, keep_good, score_quality
from bidloom.llm.tables import read_labels
from tests.comparison import collect_rows
from tests.llm.corpus import documents, labels, generate_prose, generate_words


def good(at):
    return at, generate_prose(at, 40 + at % 50), "en", "library"


def shouting(at):
    return at, generate_prose(at, 40 + at % 50).upper(), "en", "farm"


def numbers(at, source="farm"):
    return (
        at,
        generate_prose(at, 40 + at % 50).translate(
            str.maketrans("abcdefghijklmn", "0123456789KLMN")
        ),
        "en",
        source,
    )


def test_content_view_learns_unlabelled_spam_type_from_metadata_pseudo_labels(spark):
    spam_rows = [*map(shouting, range(900, 1_500)), *map(numbers, range(1_500, 1_800))]
    docs_df = documents(spark, [*map(good, range(900)), *spam_rows])
    labels_df = labels(
        spark, [*((i, 1) for i in range(600)), *((i, 0) for i in range(900, 1_500))]
    )
    unseen_df = documents(spark, [good(2_000), numbers(2_001, "elsewhere")])

    baseline, cotrained = (
        fit_quality(docs_df, labels_df, exchanges=rounds, confidence=0.9)
        for rounds in (0, 3)
    )

    assert (
        min(cotrained.pseudo_labels.values())
        > 0
        == max(baseline.pseudo_labels.values())
    )
    assert collect_rows(
        score_quality(unseen_df, baseline), "doc_id", "content_score > 0.5"
    ) == [(2_000, True), (2_001, True)]
    assert collect_rows(
        score_quality(unseen_df, cotrained), "doc_id", "content_score > 0.5"
    ) == [(2_000, True), (2_001, False)]


def test_handles_edge_case_documents_and_labels(spark):
    edge_case_docs = [
        (100, None),
        (101, " \n"),
        (None, generate_prose("no id"), None, None, -5),
        good(0),
        (102, generate_prose("long", 800_000)),
    ]
    repetitive_docs = [(i, f"{generate_words(i, 1)[0]} " * i) for i in range(40, 60)]
    docs_df = documents(
        spark, [*(good(i)[:2] for i in range(40)), *repetitive_docs, *edge_case_docs]
    )
    label_rows = [
        *((i, int(i < 40)) for i in range(0, 60, 2)),
        (0, 1),
        (1, None),
        (3, 0),
        (3, 1),
        (None, 0),
        (100, 1),
    ]

    model = fit_quality(docs_df, labels(spark, label_rows), exchanges=1)

    filtered_df = keep_good(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_rows(filtered_df, "doc_id")] == [
        None,
        0,
        *range(40),
        102,
    ]
    blank_scores_df = score_quality(
        docs_df.select("doc_id", "text", "score").filter("doc_id IN (100, 101)"), model
    )
    assert (
        collect_rows(blank_scores_df, "score", "content_score", "metadata_score")
        == [(0, 0, 0)] * 2
    )


@pytest.mark.parametrize("labelled", [[], [(0, 0)], [(0, 1), (1, 1)]])
def test_keeps_all_nonempty_documents_when_a_label_class_is_missing(spark, labelled):
    docs_df = documents(spark, [good(0), shouting(1), (2, None)])
    assert collect_rows(
        keep_good(docs_df, fit_quality(docs_df, labels(spark, labelled))), "doc_id"
    ) == [(0,), (1,)]


def test_trains_with_one_label_per_class(spark):
    docs_df = documents(spark, [good(0), shouting(1)])
    assert collect_rows(
        keep_good(
            docs_df, fit_quality(docs_df, labels(spark, [(0, 1), (1, 0)]), exchanges=1)
        ),
        "doc_id",
    ) == [(0,)]


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, week_dir):
    scores_df = jobs.quality_scores(spark, week_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_labels(spark, week_dir, "quality"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_rows(held_out_df.groupBy("label").avg("predicted"))
    )
    assert positive_rate_by_label[0] <= 0.1 and positive_rate_by_label[1] >= 0.99
    assert collect_rows(held_out_df, "avg(pow(score - label, 2)) < 0.02") == [(True,)]
