"""Two disjoint feature views of a document. Values are roughly in [0, 1]; the first is a constant 1 (intercept)."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
import zstandard

from bidloom.llm.batches import utf8_bytes
from bidloom.llm.shingles import shingle_set, word_hashes

VIEWS = ("content", "metadata")

# Input columns for feature extraction and their expected types.
INPUT_TYPES = {
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    " ",
    ".,",
    string.punctuation.replace(".", "").replace(",", ""),
    *string.punctuation,
)
_GROUP_OF_BYTE = np.array(
    [[chr(byte) in group for group in _CHARACTER_GROUPS] for byte in range(256)],
    np.float32,
)

_WORD_BUCKETS = 64
_LANGUAGE_BUCKETS = 16
_SOURCE_BUCKETS = 48

# Smoothing terms added to word and byte counts so that very short texts do not produce extreme ratios.
_DAMPING_WORDS, _DAMPING_BYTES = 10, 60


def _word_features(words: np.ndarray) -> np.ndarray:
    """Compute word and phrase repetition ratios and hashed bag-of-words frequencies."""
    counts = np.unique(words, return_counts=True)[1]
    repetition_counts = (
        len(words) - len(counts),
        counts.max(initial=1) - 1,
        np.count_nonzero(words[1:] == words[:-1]),
        max(len(words) - 2 - len(shingle_set(words, 3)), 0),
    )
    bucket_counts = np.bincount(
        (words % _WORD_BUCKETS).astype(np.int64), minlength=_WORD_BUCKETS
    )
    return np.concatenate([repetition_counts, bucket_counts]) / (
        len(words) + _DAMPING_WORDS
    )


def _content_features(texts: pa.Array, bodies: list[np.ndarray]) -> np.ndarray:
    """Compute character-level and word-level features for each text."""
    sizes = np.array([len(body) for body in bodies])
    char_counts = (
        np.array([np.bincount(body, minlength=256) for body in bodies], np.float32)
        @ _GROUP_OF_BYTE
    )
    words_by_text = word_hashes(texts)
    word_length = np.log(
        (sizes + _DAMPING_BYTES)
        / (np.array([len(words) for words in words_by_text]) + _DAMPING_WORDS)
    )
    char_ratios = np.sqrt(char_counts / (sizes[:, None] + _DAMPING_BYTES))
    return np.column_stack(
        [
            np.ones(len(texts)),
            word_length - 1,
            char_ratios,
            [_word_features(words) for words in words_by_text],
        ]
    )


def _one_hot(values: pa.Array, num_buckets: int) -> np.ndarray:
    return np.eye(num_buckets)[
        [
            zlib.crc32((value or "").encode()) % num_buckets
            for value in values.to_pylist()
        ]
    ]


def _metadata_features(batch: pa.RecordBatch, bodies: list[np.ndarray]) -> np.ndarray:
    """Compute crawl metadata features: source, language, line count, and declared, raw and compressed sizes."""
    compressor = zstandard.ZstdCompressor(level=1)
    stats = [
        (len(body), len(compressor.compress(body)), np.count_nonzero(body == ord("\n")))
        for body in bodies
    ]
    size, compressed_size, num_lines = np.array(stats).T
    log_sizes = (
        np.log1p(
            [
                batch["n_chars"].fill_null(0).to_numpy().clip(0),
                size,
                compressed_size,
                num_lines,
            ]
        ).T
        / 10
    )
    space_saving = 1 - (compressed_size + _DAMPING_BYTES) / (size + _DAMPING_BYTES)
    # Scale down language and source so that they need many labels before they outweigh other features.
    categorical = (
        np.hstack(
            [
                _one_hot(batch["lang"], _LANGUAGE_BUCKETS),
                _one_hot(batch["source"], _SOURCE_BUCKETS),
            ]
        )
        / 20
    )
    return np.column_stack(
        [np.ones(len(batch)), log_sizes, space_saving, space_saving**2, categorical]
    )


def extract_features(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return one feature matrix per view, with a row per document. Null text counts as empty and null sizes as 0."""
    data, offsets = utf8_bytes(batch["text"])
    bodies = np.split(data, offsets[1:-1])
    matrices = _content_features(batch["text"], bodies), _metadata_features(
        batch, bodies
    )
    return {view: matrix.astype(np.float32) for view, matrix in zip(VIEWS, matrices)}
