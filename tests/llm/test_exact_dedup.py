"""Test exact deduplication against in-memory reference results."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length

from bidloom.llm import jobs, sql
from bidloom.llm.exact_dedup import drop_copies, find_copies, without_white_space
from bidloom.llm.exact_dedup.trie import Entry, OwnerTrie
from bidloom.llm.rows import MAX_BROADCAST_KEYS
from tests.comparison import collect_rows
from tests.llm.corpus import assert_matches_sql, documents, generate_prose


@given(st.lists(st.text("ab", max_size=6)), st.integers(0, 6_000), st.booleans())
def test_trie_spill_is_lossless_and_never_partially_retains_closed_keys(
    texts, max_bytes, close
):
    trie = OwnerTrie()
    spilled = []
    keys = [text.encode() for text in texts]
    for doc_id, key in reversed(list(enumerate(keys))):
        if not trie.insert(entry := Entry(key, (doc_id,), 1)):
            spilled.append(entry)
        spilled.extend(trie.shrink(max_bytes, close))
        assert len(list(trie)) == 1 or 0 < 600 * len(list(trie)) <= max_bytes

    for key in set(keys):
        partials = [entry for entry in (*trie, *spilled) if entry.key == key]
        assert min(partial.rank for partial in partials) == (keys.index(key),)
        assert sum(partial.copies for partial in partials) == keys.count(key)
    assert not close or not {entry.key for entry in trie} & {
        entry.key for entry in spilled
    }


def test_finds_duplicates_with_spilled_subtrees_and_hot_key(spark, as_if_huge):
    texts = [
        generate_prose("hot" if i % 3 == 0 else i % 200)[: 20 + i % 2]
        for i in range(900)
    ]
    result_df = find_copies(documents(spark, enumerate(texts)), trie_bytes=5_000)
    assert collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (doc_id, texts.index(text), texts.count(text), doc_id == texts.index(text))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark, configure):
    prefix = "x" * 6_000_000
    blank_rows = [(1, None), (2, ""), (3, "\x0b\x0c")]
    variant_rows = [
        (4, "ab"),
        (6, "a b"),
        (5, "a\nb"),
        (5, "a\nb"),
        (None, "a\tb"),
        (7, "a\u00a0b"),
        (8, "AB"),
    ]
    docs = documents(
        spark,
        [
            *blank_rows,
            *variant_rows,
            (9, f"{prefix}a"),
            (10, f"{prefix}b"),
            (11, f"{prefix}a"),
        ],
    )
    dedup_args = without_white_space("text"), -length("text")

    result_df = find_copies(docs, *dedup_args)

    assert collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 5, 5, False),
        *[(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)],
        *[
            (4, 5, 5, False),
            (5, 5, 5, False),
            (5, 5, 5, True),
            (6, 5, 5, False),
            (7, 7, 1, True),
            (8, 8, 1, True),
        ],
        *[(9, 9, 2, True), (10, 10, 1, True), (11, 9, 2, False)],
    ]
    assert collect_rows(result_df.filter("doc_id = 1"), "text_sha256") == [
        (hashlib.sha256().hexdigest(),)
    ]
    configure(MAX_BROADCAST_KEYS.key, 0)
    deduped_df = drop_copies(docs, *dedup_args)
    assert deduped_df.columns == docs.columns and collect_rows(
        deduped_df, "doc_id"
    ) == [(3,), (5,), (7,), (8,), (9,), (10,)]


def test_job_matches_reference_sql(spark, week_dir):
    assert_matches_sql(
        jobs.exact_copy_groups(spark, week_dir), sql.EXACT_COPY_GROUPS, week_dir
    )
