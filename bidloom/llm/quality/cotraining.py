"""Co-training (Blum and Mitchell, 1998).

Each view has its own logistic classifier. In every round, Spark scores all unlabelled documents with both, and each
view's confident predictions become pseudo-labels for the other. Labels held out from both views are then used to
calibrate each view and fit the blend weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    lit,
    min_by,
    signum,
    struct,
    when,
    xxhash64,
)

from bidloom.llm.batches import map_text_batches, slice_by_bytes
from bidloom.llm.labels import sample_labels
from bidloom.llm.logistic import fit_logistic, sigmoid
from bidloom.llm.quality.views import INPUT_TYPES, VIEWS, extract_features
from bidloom.llm.rows import input_row_struct, document_id, deterministic_uniform
from bidloom.sources.scratch import materialize

_SCORE_COLUMNS = ("content_score", "metadata_score", "score")

_VIEW_RIDGE = 0.01
_CALIBRATION_RIDGE = 2.0
_CALIBRATION_EVERY = 4

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A co-trained quality classifier.

    ``views`` holds each view's weights, which produce calibrated log odds, and is empty if the model is untrained.
    ``blend`` holds the intercept and coefficients that combine those log odds.
    """

    views: Weights
    blend: np.ndarray
    pseudo_labels: dict[str, int]

    def scores(self, batch: pa.RecordBatch) -> pa.StructArray:
        logits = np.zeros((len(VIEWS), len(batch)))
        if self.views:
            logits = np.array(
                [
                    features @ self.views[view]
                    for view, features in extract_features(batch).items()
                ]
            )
        has_text = (
            pc.match_substring_regex(batch["text"], r"\S")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        probs = (
            sigmoid(np.vstack([logits, self.blend[0] + self.blend[1:] @ logits]))
            * has_text
        )
        return pa.StructArray.from_arrays(list(probs), _SCORE_COLUMNS)


def _input_columns(docs: DataFrame) -> list[Column]:
    present = {name.lower() for name in docs.columns}
    return [
        (col(name) if name in present else lit(None)).cast(dtype).alias(name)
        for name, dtype in INPUT_TYPES.items()
    ]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).astype(float)


def _extract_feature_lists(batch: pa.RecordBatch) -> dict:
    return {
        view: pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
        )
        for view, matrix in extract_features(batch).items()
    }


def _fit_views(train_sets: dict[str, pa.Table]) -> Weights:
    return {
        view: fit_logistic(
            _to_matrix(rows[view]), rows["label"].to_numpy(), _VIEW_RIDGE
        )
        for view, rows in train_sets.items()
    }


def _pseudo_labels(
    unlabelled: DataFrame,
    view_weights: Weights,
    confidence: float,
    quotas: list[float],
    seed: int,
) -> pa.Table:
    """Uniformly sample about ``quotas[label]`` documents per ``student`` view that the other view labels confidently.

    Documents for which the student confidently predicts the opposite label are excluded.
    """

    @arrow_udf("struct<content double, metadata double>")
    def predict_logits(content: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = [
            _to_matrix(content) @ view_weights["content"],
            _to_matrix(metadata) @ view_weights["metadata"],
        ]
        return pa.StructArray.from_arrays(logits, VIEWS)

    def pseudo_label(student: str, teacher: str) -> Column:
        teacher_logit = col("odds")[teacher]
        student_logit = col("odds")[student]
        cutoff = math.log(confidence / (1 - confidence))
        label = when(
            (F.abs(teacher_logit) >= cutoff)
            & (signum(teacher_logit) * student_logit > -cutoff),
            (teacher_logit > 0).cast("double"),
        )
        return struct(lit(student).alias("student"), label.alias("label"))

    candidates = (
        unlabelled.withColumn("odds", predict_logits(*VIEWS))
        .select(
            "key",
            *VIEWS,
            inline(array(pseudo_label(*VIEWS), pseudo_label(*reversed(VIEWS)))),
        )
        .filter("label IS NOT NULL")
    )
    fraction = lit(0.0)
    for student, label, count in (
        candidates.groupBy("student", "label").count().collect()
    ):
        in_group = (col("student") == student) & (col("label") == label)
        fraction = when(in_group, quotas[int(label)] / count).otherwise(fraction)
    sampled = candidates.filter(deterministic_uniform(lit(seed), col("key")) < fraction)
    return sampled.dropDuplicates(["student", "key"]).toArrow().sort_by("key")


def _calibrate_views(
    view_weights: Weights, holdout: pa.Table, positive_rate: float
) -> tuple[Weights, np.ndarray]:
    """Calibrate each view with Platt scaling, then fit the blend with a prior that treats the views as independent."""
    labels = holdout["label"].to_numpy()
    ones = np.ones(len(holdout))
    calibrated, logits = {}, []
    for view, weights in view_weights.items():
        features = (
            _to_matrix(holdout[view]) if len(holdout) else np.zeros((0, len(weights)))
        )
        shift, scale = fit_logistic(
            np.c_[ones, features @ weights],
            labels,
            _CALIBRATION_RIDGE,
            np.array([0.0, 1.0]),
        )
        calibrated[view] = scale * weights
        calibrated[view][0] += shift
        logits.append(features @ calibrated[view])
    blend_prior = np.array([math.log((1 - positive_rate) / positive_rate), 1, 1])
    return calibrated, fit_logistic(
        np.column_stack([ones, *logits]), labels, _CALIBRATION_RIDGE, blend_prior
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 20_000,
    exchanges: int = 3,
    growth: float = 0.2,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train a quality model on at most ``max_labelled`` labelled documents, treating the rest as unlabelled.

    ``labels`` (doc_id, label) uses 1 for high quality and 0 for low. In each of ``exchanges`` rounds, a view gains
    about ``growth`` times as many pseudo-labels as there are labels, with the same class balance, sampled from all
    documents that the other view predicts with at least ``confidence``. ``lang``, ``source`` and ``n_chars`` may be
    null or missing. Blank texts are ignored, and labelled rows are deduplicated by id. Unless both classes are present,
    the model is untrained and every non-blank text scores 0.5.
    """
    inputs = docs.filter(col("text").rlike(r"\S")).select(
        document_id(), *_input_columns(docs)
    )
    schema = "doc_id bigint, key bigint, content array<float>, metadata array<float>"
    features = map_text_batches(
        inputs.withColumn("key", xxhash64("doc_id", *INPUT_TYPES)),
        _extract_feature_lists,
        schema,
    )
    features = materialize(
        features.join(sample_labels(labels, max_labelled), "doc_id", "left"), "views"
    )

    deduped = (
        features.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(min_by(struct("*"), "key").alias("row"))
    )
    labelled = (
        deduped.select("row.*")
        .toArrow()
        .sort_by([("label", "ascending"), ("key", "ascending")])
    )
    num_pos = int(labelled["label"].to_numpy().sum())
    num_neg = len(labelled) - num_pos
    if not num_pos or not num_neg:
        return QualityModel({}, np.zeros(1 + len(VIEWS)), dict.fromkeys(VIEWS, 0))
    holdout_mask = (
        np.concatenate([np.arange(1, num_neg + 1), np.arange(1, num_pos + 1)])
        % _CALIBRATION_EVERY
        == 0
    )
    train_rows = labelled.filter(~holdout_mask)

    train_sets = {view: train_rows.select([view, "label"]) for view in VIEWS}
    for round_index in range(exchanges):
        pseudo_labelled = _pseudo_labels(
            features.filter("label IS NULL"),
            _fit_views(train_sets),
            confidence,
            [growth * num_neg, growth * num_pos],
            round_index,
        )
        for view in VIEWS:
            new_rows = pseudo_labelled.filter(pc.field("student") == view).select(
                [view, "label"]
            )
            train_sets[view] = pa.concat_tables(
                [train_sets[view], new_rows], promote_options="permissive"
            )
    view_weights, blend = _calibrate_views(
        _fit_views(train_sets), labelled.filter(holdout_mask), num_pos / len(labelled)
    )
    return QualityModel(
        view_weights,
        blend,
        {view: len(rows) - len(train_rows) for view, rows in train_sets.items()},
    )


def _score_documents(docs: DataFrame, model: QualityModel) -> Column:
    @arrow_udf(", ".join(f"{name} double" for name in _SCORE_COLUMNS))
    def score(
        text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch([text, lang, source, n_chars], list(INPUT_TYPES))
        return pa.concat_arrays(
            [model.scores(batch[rows]) for rows in slice_by_bytes(text)]
        )

    return score(*_input_columns(docs))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add document-level quality probabilities: ``content_score``, ``metadata_score`` and the combined ``score``.

    Null or blank text scores 0. Returns one row per input row without a shuffle; identical rows get identical scores.
    """
    return docs.select(
        input_row_struct(*_SCORE_COLUMNS), _score_documents(docs, model).alias("scores")
    ).select("row.*", "scores.*")


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(_score_documents(docs, model)["score"] >= threshold)
