"""Tests that chunking and packing preserve tokens and that bin selection matches a brute-force search."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidloom.llm import jobs
from bidloom.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from bidloom.llm.packing.best_fit import OpenBins
from tests.builders import read_stored_rows
from tests.comparison import collect_rows
from tests.llm.corpus import documents, make_df, generate_prose


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def iter_expected_chunks(docs, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_open_bins_selects_best_fit_and_evicts_fullest_bin(lengths, max_open_bins):
    bins, free_capacities, used_by_bin = OpenBins(12, max_open_bins), [], {}
    for length in lengths:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=12
        )
        if best_fit < 12:
            free_capacities.remove(best_fit)
        if best_fit > length:
            free_capacities = [
                *sorted(free_capacities)[len(free_capacities) == max_open_bins :],
                best_fit - length,
            ]
        bin_id, offset = bins.place(length)
        assert (offset, used_by_bin.get(bin_id, 0), bins.open) == (
            12 - best_fit,
            offset,
            len(free_capacities),
        )
        used_by_bin[bin_id] = offset + length


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunks_match_tokenizer_ids_for_any_whitespace(spark, name):
    rng = random.Random(1)
    fragments = [*"   \n\t\u00a0\u0085\u3000\x1faé語😀7!", "'s", "<|endoftext|>"]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2_000)
    )
    texts = [None, "", " ", generate_prose("long", 30_000), *random_texts]
    chunks_df = cut_pieces(
        documents(spark, enumerate(texts)),
        get_tokenizer_path(name),
        capacity=16,
        end_id=2,
    )
    assert collect_rows(chunks_df) == list(
        iter_expected_chunks(enumerate(texts), get_tokenizer_path(name), 16)
    )


def test_sequences_preserve_all_chunks_with_null_and_duplicate_rows(spark):
    docs = [
        *((i, generate_prose(i, i % 40)) for i in range(200)),
        *[(7, "the same row")] * 100,
        (None, None),
    ]
    chunks_df = cut_pieces(
        documents(spark, docs), get_tokenizer_path(), capacity=64, end_id=2
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "0 AS lane", "0 AS row", "'x' AS offset"),
        capacity=64,
        open_bins=8,
    )

    unpacked = []
    for _, token_bytes, length, doc_ids, offsets in collect_rows(
        assemble_sequences(packed_df)
    ):
        assert offsets[0] == 0 and len(token_bytes) == 4 * length <= 4 * 64
        spans = zip(doc_ids, offsets, [*offsets[1:], length])
        unpacked += [
            (doc_id, token_bytes[4 * start : 4 * end]) for doc_id, start, end in spans
        ]
    assert Counter(unpacked) == Counter(
        (row[0], row[4]) for row in iter_expected_chunks(docs, get_tokenizer_path(), 64)
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(make_df(spark, "length bigint", [(3,), (length,)]), capacity=8)


def test_job_wastes_under_one_percent_of_capacity(spark, week_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(week_dir, "documents")
    ]
    expected = sorted(
        (*row[:4], zlib.crc32(row[4]))
        for row in iter_expected_chunks(docs, get_tokenizer_path(), 1_024)
    )
    actual = collect_rows(jobs.packed_pieces(spark, week_dir))
    assert [row[:5] for row in actual] == expected
    assert sum(row[3] for row in actual) > 0.99 * 1_024 * len(
        {row[5] for row in actual}
    )
