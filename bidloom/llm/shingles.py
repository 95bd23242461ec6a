"""Words and word shingles as 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bidloom.llm.batches import sorted_distinct

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the hashes of its words: what lies between ASCII white space, with A-Z lower-cased."""
    by_text = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = by_text.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    codes = coded.indices.to_numpy()
    # White space at either end of a text leaves an empty word.
    real = (pc.binary_length(coded.dictionary).to_numpy() > 0)[codes]
    offsets = np.concatenate([[0], np.cumsum(real)])[by_text.offsets.to_numpy()]
    return np.split(hashes[codes[real]], offsets[1:-1])


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, ascending. Fewer words are one shingle, and none are none."""
    if not len(words):
        return np.zeros(0, np.int64)
    count = max(len(words) - width, 0) + 1
    hashes = words[:count]
    for offset in range(1, min(width, len(words))):
        hashes = hashes * _MULTIPLIER + words[offset : offset + count]
    return sorted_distinct(hashes.view(np.int64))
