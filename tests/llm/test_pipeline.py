"""Tests for the pipeline stages run in sequence and for every job on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from bidloom.llm import jobs
from bidloom.sources.scratch import materialize
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_prose, write_corpus


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (i, generate_prose(i, 100 + 20 * i), "en", "large" if i > 4 else None)
        for i in range(40)
    ]
    # Synthetic text, deliberately corrupted for this test.
    spam_rows = [(i, "BUY!! NOW!! " * i, "en", "large") for i in range(40, 60)]
    duplicates = [
        (60, clean_rows[0][1]),
        (61, clean_rows[1][1].replace(". ", ".\n")),
        clean_rows[2],
    ]
    near_duplicates = [
        (62, f"{clean_rows[3][1]} More."),
        (63, f"Before. {clean_rows[3][1]}"),
    ]
    input_rows = [
        *clean_rows,
        *spam_rows,
        *duplicates,
        *near_duplicates,
        (64, None),
        (65, ""),
        (None, generate_prose("no id")),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=input_rows,
        labels=[(i, int(i < 40)) for i in range(0, 60, 2)],
    )

    docs_df, ids_by_stage = documents(spark, input_rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        docs_df = materialize(result_df).selectExpr("*", "0 AS row", "0 AS length")
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")]

    assert ids_by_stage["quality_classifier"] == [
        None,
        *sorted([*range(40), 2, 60, 61, 62, 63]),
    ]
    assert ids_by_stage["exact_dedup"] == [None, *range(40), 62, 63]
    assert ids_by_stage["jaccard_join"] == [None, *range(40)]
    sample_counts = Counter(ids_by_stage["source_mixing"])
    assert (
        sample_counts.keys() < {None, *range(40)}
        and sum(sample_counts[i] for i in range(5)) > 10
    )
    packed_df = corpus_pipeline.run(spark, data_dir).filter("piece = 0")
    assert [doc_id for (doc_id,) in collect_rows(packed_df, "doc_id")] == ids_by_stage[
        "source_mixing"
    ]


@pytest.mark.parametrize("job", [corpus_pipeline.run, *jobs.JOBS.values()])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
