"""Tests for learning sentence-level toxicity from document labels. The toxic terms are made-up words."""

import pytest

from bidloom.llm import jobs
from bidloom.llm.tables import read_labels
from bidloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from bidloom.llm.toxicity.noisy_or import BIAS
from tests.builders import read_stored_rows
from tests.comparison import collect_rows
from tests.llm.corpus import (
    documents,
    labels,
    generate_prose,
    generate_words,
    write_corpus,
)


def test_detects_toxic_sentences_using_only_document_labels(spark):
    def make_text(doc_id):
        word = (
            ["zorblat", "zorblats", "wüxq"][doc_id % 3] if doc_id % 4 == 0 else "friend"
        )
        return f"{generate_prose(doc_id)} You {word}, {generate_words(-doc_id, 1)[0]}! {generate_prose(f'after {doc_id}', doc_id)}"

    edge_case_docs = [
        (200, None),
        (201, ""),
        (None, "zorblat"),
        (0, make_text(0)),
        (202, "zorblat"),
    ]
    edge_case_labels = [
        (200, 1),
        (201, 1),
        (None, 0),
        (0, 1),
        (1, None),
        (202, 0),
        (202, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, [*((i, make_text(i)) for i in range(160)), *edge_case_docs]),
        labels(spark, [*((i, int(i % 4 == 0)) for i in range(160)), *edge_case_labels]),
    )

    long_text = generate_prose("long", 200_000)
    mixed_text = "Ünïcode first. What a “WÜXQ”!\nYou friend.\nZorblatting"
    unseen_docs = [
        (1, mixed_text),
        (2, long_text),
        (3, f"{long_text} A zorblat."),
        (4, None),
        (5, ""),
    ]
    scores_df = score_toxicity(documents(spark, unseen_docs * 2), model)
    actual = collect_rows(
        scores_df,
        "doc_id",
        "round(score)",
        "transform(offending, at -> (at.start, at.length, at.sentence))",
    )
    assert actual[::2] == actual[1::2]
    assert actual[::2] == [
        (1, 1, [(15, 14, "What a “WÜXQ”!"), (42, 11, "Zorblatting")]),
        (2, 0, []),
        (3, 1, [(len(long_text) + 1, 10, "A zorblat.")]),
        (4, 0, []),
        (5, 0, []),
    ]


def test_sentence_scores_combine_by_noisy_or(spark):
    docs_df = documents(
        spark, enumerate(["Meh.", "Meh meh. Fine. Meh?", "Meh. Meh. Meh.", "Mehr."])
    )
    scores_df = score_toxicity(docs_df, ToxicityModel({"meh ": -BIAS}))
    assert collect_rows(scores_df, "doc_id", "round(score, 9)") == list(
        enumerate([0.5, 0.75, 0.875, 0])
    )


@pytest.mark.parametrize(
    "labelled", [[], [(0, 1), (1, 1)], [(0, 0), (1, 0)], [(0, 0), (1, 1)]]
)
def test_insufficient_labels_produce_zero_scores(spark, labelled):
    docs_df = documents(spark, [(0, generate_prose(0)), (1, generate_prose(1))])
    assert collect_rows(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, labelled))), "score"
    ) == [(0,), (0,)]


def test_job_is_accurate_on_held_out_labels_without_leakage(spark, week_dir, tmp_path):
    scores_df = jobs.toxicity_scores(spark, week_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_labels(spark, week_dir, "toxic"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_rows(held_out_df.groupBy("label").avg("predicted"))
    )
    assert positive_rate_by_label[0] <= 0.02 and positive_rate_by_label[1] >= 0.7

    held_out_ids = {doc_id for (doc_id,) in collect_rows(held_out_df, "doc_id")}
    stored_labels = [
        (row["doc_id"], row["toxic"]) for row in read_stored_rows(week_dir, "labels")
    ]
    flipped_labels = [
        (doc_id, None, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in stored_labels
    ]
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(week_dir, "documents")
    ]
    rerun_df = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert dict(collect_rows(rerun_df, "doc_id", "score")) == pytest.approx(
        dict(collect_rows(scores_df, "doc_id", "score")), abs=1e-3
    )
