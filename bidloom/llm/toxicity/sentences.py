"""Sentence splitting and feature extraction for a batch of documents.

A feature is either a lower-cased word with a trailing space or a word prefix. Prefixes let the model
generalize to unseen forms of a word in any language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidloom.llm.batches import split_texts, parent_row_indices, sorted_distinct

_PREFIX_LENGTHS = range(4, 9)


def _sentence_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets after each newline and after each space that follows ``.``, ``!`` or ``?``."""
    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    boundary_spaces = spaces[np.isin(data[spaces - 1], list(b".!?"))]
    return np.concatenate([boundary_spaces, np.flatnonzero(data == ord("\n"))]) + 1


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_distinct(first.astype(np.int64) << 32 | second), 1 << 32)


class Sentences:
    """Documents split into sentences without gaps. Document ``i`` consists of ``texts[offsets[i] : offsets[i + 1]]``."""

    def __init__(self, documents: pa.Array) -> None:
        self.texts, self.offsets = split_texts(documents, _sentence_starts)
        self.documents = parent_row_indices(self.offsets)

    def features(
        self, vocabulary: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return sorted, distinct (sentence, feature) index pairs and the vocabulary, which defaults to all features."""
        sentence_tokens = pc.ascii_split_whitespace(self.texts)
        tokens = sentence_tokens.flatten().dictionary_encode()
        token_words = pc.split_pattern_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+"
        )
        non_empty = pc.greater(pc.binary_length(token_words.flatten()), 0)
        words = pc.binary_join_element_wise(
            token_words.flatten().filter(non_empty).cast(pa.string()), "", " "
        )
        feature_names = pa.concat_arrays(
            [
                words,
                *(
                    pc.utf8_slice_codeunits(words, 0, length)
                    for length in _PREFIX_LENGTHS
                ),
            ]
        )
        vocabulary = feature_names.unique() if vocabulary is None else vocabulary

        feature_ids = pc.index_in(feature_names, vocabulary).fill_null(-1).to_numpy()
        token_ids = np.tile(
            pc.list_parent_indices(token_words).filter(non_empty).to_numpy(),
            1 + len(_PREFIX_LENGTHS),
        )
        token_ids, feature_ids = distinct_pairs(
            token_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]
        )
        offsets = np.searchsorted(token_ids, np.arange(len(tokens.dictionary) + 1))
        token_features = pa.LargeListArray.from_arrays(
            offsets, feature_ids.astype(np.int32)
        ).take(tokens.indices)
        sentence_ids = parent_row_indices(
            token_features.offsets.to_numpy()[sentence_tokens.offsets.to_numpy()]
        )
        return (
            *distinct_pairs(sentence_ids, token_features.flatten().to_numpy()),
            vocabulary,
        )
