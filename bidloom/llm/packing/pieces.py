"""Tokenize documents and split long ones into pieces that each fit in one sequence."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bidloom.llm.batches import (
    arrow_schema,
    split_texts,
    parent_row_indices,
    slice_by_bytes,
    utf8_bytes,
)
from bidloom.llm.rows import document_id

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_BYTES = 4

# When a worker's word cache exceeds this size, only the oldest half is kept, since frequent words tend to appear first.
_CACHE_BYTES = 32 << 20

# The tokenizer is fastest on texts of about this many words. Each call uses a few hundred bytes of memory per token.
_WORDS_PER_RUN = 16
_TEXTS_PER_CALL = 128


def _splits_before_spaces(config: dict) -> bool:
    """Check that the tokenizer encodes every byte and always splits before a space that follows a visible character."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that follow visible ASCII or U+00C0 to U+07FF, none of which is whitespace."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    return spaces[
        (prev_byte > 0x20) & (prev_byte < 0x7F)
        | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    ]


def _load(tokenizer_json: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
    ids, offsets = array("I"), [0]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts.slice(start, _TEXTS_PER_CALL).fill_null("").to_pylist()
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
    return np.asarray(ids), np.array(offsets)


class _CachedWordEncoder:
    """Equivalent to ``_encode_texts``, but several times faster because it caches the ids of each distinct word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Byte-level tokens use one character per byte.
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_texts(texts, _word_starts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        ids_by_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        return (
            ids_by_word.flatten().to_numpy(),
            ids_by_word.offsets.to_numpy()[word_offsets],
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and adding any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        return cache_indices

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode words in runs, concatenated only where tokens cannot merge, then split the ids by byte offset."""
        data, offsets = utf8_bytes(words)
        can_concat = np.isin(offsets, _word_starts(data), kind="table")
        run_offsets = offsets[
            ~can_concat | (np.arange(len(offsets)) % _WORDS_PER_RUN == 0)
        ]
        runs = pa.LargeStringArray.from_buffers(
            len(run_offsets) - 1, pa.py_buffer(run_offsets), pa.py_buffer(data)
        )
        ids, _ = _encode_texts(self._tokenizer, runs)
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> list:
    lengths = np.diff(doc_offsets)
    piece_counts = -(-lengths // capacity)
    piece_offsets = np.concatenate([[0], np.cumsum(piece_counts)])
    doc_indices = parent_row_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    end = (
        lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    byte_offsets = np.concatenate([[0], doc_offsets[doc_indices] + end]) * _ID_BYTES
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    payload = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers)
    return [
        doc_ids.take(doc_indices),
        piece_indices,
        start,
        end - start,
        payload.cast(pa.binary()),
    ]


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into pieces: doc_id, piece (zero-based), start, length and ``ids`` (little-endian uint32).

    Each text is tokenized in full and ``end_id`` is appended, so a null or empty text yields one token. Only documents
    longer than ``capacity`` are split, and only their first piece may be shorter than that. Every row is a separate
    document, even with a null or duplicate ``doc_id``. Only ``doc_id`` and ``text`` are read. ``tokenizer_path``
    points to a ``tokenizers`` JSON file, which only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_word_cache = _splits_before_spaces(json.loads(tokenizer_json))
    schema = arrow_schema(_PIECES_SCHEMA)
    # Python workers reuse broadcast values across tasks, so storing the encoder there also preserves its word cache.
    state = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encode" not in state.value:
            tokenizer = _load(state.value["definition"])
            state.value["encode"] = (
                _CachedWordEncoder(tokenizer)
                if use_word_cache
                else partial(_encode_texts, tokenizer)
            )
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                ids, offsets = state.value["encode"](batch["text"][rows])
                with_eos = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
                yield pa.record_batch(
                    _split_into_pieces(batch["doc_id"][rows], *with_eos, capacity),
                    schema=schema,
                )

    return docs.select(document_id(), "text").mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )
