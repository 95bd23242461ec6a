"""Train a toxicity model on a sample of labelled documents and score a full corpus without a shuffle."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    ln,
    min_by,
    octet_length,
    sqrt,
    zeroifnull,
)

from bidloom.llm.batches import map_text_batches, slice_by_bytes
from bidloom.llm.labels import sample_labels
from bidloom.llm.logistic import sigmoid
from bidloom.llm.rows import input_row_struct, document_id
from bidloom.llm.shingles import shingle_set, word_hashes
from bidloom.llm.toxicity.noisy_or import BIAS, Bags, fit_weights, hazard
from bidloom.llm.toxicity.sentences import Sentences, distinct_pairs
from bidloom.sources.scratch import materialize

_RESULT_SCHEMA = "struct<score double, offending array<struct<start bigint, length int, score double, sentence string>>>"

# Initialize weights to this fraction of each feature's log odds, since one word produces several features. With zero
# initialization, a toxic word would stay at zero if it always co-occurred with words that already explain the label.
_PRIOR_SHARE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that indicate toxicity: whole words (with a trailing space) and word prefixes."""

    weights: dict[str, float]

    def judge(self, documents: pa.Array, sentence_threshold: float) -> pa.StructArray:
        sentences = Sentences(documents)
        sentence_ids, feature_ids, _ = sentences.features(
            pa.array(list(self.weights), pa.string())
        )
        weight_sums = np.bincount(
            sentence_ids,
            np.array(list(self.weights.values()))[feature_ids],
            len(sentences.texts),
        )
        hazards = np.bincount(
            sentences.documents,
            hazard(BIAS + weight_sums) * (weight_sums > 0),
            len(documents),
        )

        scores = sigmoid(BIAS + weight_sums)
        flagged_ids = np.flatnonzero(scores >= sentence_threshold)
        char_offsets = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(sentences.texts).to_numpy())]
        )
        texts = pc.ascii_rtrim_whitespace(sentences.texts.take(flagged_ids)).cast(
            pa.string()
        )
        span_starts = (
            char_offsets[flagged_ids]
            - char_offsets[sentences.offsets[sentences.documents[flagged_ids]]]
        )
        fields = {
            "start": span_starts,
            "length": pc.utf8_length(texts),
            "score": scores[flagged_ids],
            "sentence": texts,
        }
        spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        offending = pa.ListArray.from_arrays(
            np.searchsorted(flagged_ids, sentences.offsets), spans
        )
        return pa.StructArray.from_arrays(
            [1 - np.exp(-hazards), offending], ["score", "offending"]
        )


def _training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate labelled texts by id and near-duplicate signature, as repeats would make all their words look toxic."""

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        return {
            "family": [
                shingle_set(words, 3)[:2].tobytes()
                for words in word_hashes(batch["text"])
            ]
        }

    labelled_docs = (
        docs.select(document_id(), "text")
        .filter("text <> ''")
        .join(labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return (
        map_text_batches(
            labelled_docs,
            compute_signatures,
            "doc_id bigint, label double, text string, family binary",
        )
        .groupBy("family", "label")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
    )


def _count_features(batch: pa.RecordBatch) -> dict:
    sentences = Sentences(batch["text"])
    sentence_ids, feature_ids, vocabulary = sentences.features()
    doc_indices, feature_ids = distinct_pairs(
        sentences.documents[sentence_ids], feature_ids
    )
    is_toxic = batch["label"].to_numpy()[doc_indices] > 0
    return {
        "feature": vocabulary,
        "toxic": np.bincount(feature_ids[is_toxic], minlength=len(vocabulary)),
        "documents": np.bincount(feature_ids, minlength=len(vocabulary)),
    }


def _select_toxic_features(
    examples: DataFrame, base_rate: float, min_ratio: float, limit: int
) -> pa.Table:
    """Return the features most overrepresented in toxic documents, with ``log_odds`` and log-likelihood ``ratio``."""
    counts = (
        map_text_batches(
            examples, _count_features, "feature string, toxic bigint, documents bigint"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    )
    toxic_rate = col("toxic") / col("documents")
    n_clean = col("documents") - col("toxic")
    ratio = col("toxic") * ln(toxic_rate / base_rate) + zeroifnull(
        n_clean * ln((1 - toxic_rate) / (1 - base_rate))
    )
    log_odds = ln((col("toxic") / base_rate + 1) / (n_clean / (1 - base_rate) + 1))
    return (
        counts.filter(
            (col("toxic") > 1) & (toxic_rate >= min(2 * base_rate, (1 + base_rate) / 2))
        )
        .select("feature", log_odds.alias("log_odds"), ratio.alias("ratio"))
        .filter(col("ratio") >= min_ratio)
        .orderBy(desc("ratio"), "feature")
        .limit(limit)
        .toArrow()
    )


def _build_bags(examples: DataFrame, vocabulary: pa.Array) -> Bags:
    def extract_features(batch: pa.RecordBatch) -> dict:
        sentences = Sentences(batch["text"])
        sentence_ids, feature_ids, _ = sentences.features(vocabulary)
        offsets = np.searchsorted(sentence_ids, sentences.offsets)
        return {
            "sentences": pa.ListArray.from_arrays(offsets, sentence_ids),
            "features": pa.ListArray.from_arrays(offsets, feature_ids),
        }

    schema = (
        "doc_id bigint, label double, sentences array<bigint>, features array<bigint>"
    )
    table = (
        map_text_batches(examples, extract_features, schema).toArrow().sort_by("doc_id")
    )
    keys = (
        pc.list_parent_indices(table["sentences"]).to_numpy() << 32
        | pc.list_flatten(table["sentences"]).to_numpy()
    )
    unique_keys, sentence_ids = np.unique(keys, return_inverse=True)
    return Bags(
        table["label"].to_numpy(),
        unique_keys >> 32,
        sentence_ids,
        pc.list_flatten(table["features"]).to_numpy(),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 20_000,
    max_features: int = 4096,
    ridge: float = 2.0,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_labelled`` documents marked 0 or 1 in ``labels`` (doc_id, label).

    There is no built-in word list. Spark selects up to ``max_features`` features that are significantly more frequent
    in toxic documents; more significant features get a smaller ``ridge`` penalty. Null and empty texts are ignored and
    duplicates count once. Unless both classes remain, the model is empty and flags nothing as toxic.
    """
    examples = materialize(
        _training_examples(docs, sample_labels(labels, max_labelled)), "examples"
    )
    # Weight the base rate by length, since longer documents are more likely to contain any given feature.
    length_weight = sqrt(octet_length("text"))
    n_examples, base_rate = examples.select(
        count("*"), F.sum(col("label") * length_weight) / F.sum(length_weight)
    ).first()
    if base_rate in (None, 0, 1):
        return ToxicityModel({})
    # Correct for multiple comparisons: more documents mean more features, and so a higher maximum ratio by chance.
    selected = _select_toxic_features(
        examples, base_rate, math.log(4 * n_examples), max_features
    )
    vocabulary = selected["feature"].combine_chunks().cast(pa.string())
    prior = _PRIOR_SHARE * selected["log_odds"].to_numpy()
    weights = fit_weights(
        _build_bags(examples, vocabulary), prior, ridge / selected["ratio"].to_numpy()
    )
    return ToxicityModel(
        {
            name: weight
            for name, weight in zip(vocabulary.to_pylist(), weights.tolist())
            if weight
        }
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that any sentence in the full ``text`` is toxic, and the ``offending`` sentences.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, in order, with their zero-based start and
    length in code points. Sentences without model features contribute nothing, so clean text of any length scores 0,
    as does null or empty text. The score depends only on the text, and each input row produces one output row.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.judge(texts[rows], sentence_threshold)
                for rows in slice_by_bytes(texts)
            ]
        )

    return docs.select(
        input_row_struct("score", "offending"), score_texts("text").alias("judgement")
    ).select("row.*", "judgement.*")
