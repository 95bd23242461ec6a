"""Fit a sentence-level noisy-OR model to document labels.

A sentence with at least one model feature is toxic with probability ``sigmoid(bias + sum of feature weights)``.
A document is clean only if all its sentences are, so its hazard, ``-ln P(clean)``, is the sum of the sentence hazards.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from bidloom.llm.logistic import sigmoid

BIAS = -5.0

# Baseline hazard of a toxic label that no feature explains. Without it, one wrong label would have infinite loss.
_LEAK_PROBABILITY = 1e-4

_ADAM_STEPS = 300
_LEARNING_RATE = 0.3
_DRIFT_MEMORY, _SPREAD_MEMORY = 0.8, 0.95


class Bags(NamedTuple):
    """Labelled documents as bags of sentences, omitting featureless ones. ``sentences[i]`` contains ``features[i]``."""

    labels: np.ndarray
    document_of_sentence: np.ndarray
    sentences: np.ndarray
    features: np.ndarray


def hazard(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def _gradient(bags: Bags, weights: np.ndarray) -> np.ndarray:
    """Compute the document log-loss gradient. In a toxic document, the highest-scoring sentences contribute most."""
    logits = BIAS + np.bincount(
        bags.sentences, weights[bags.features], len(bags.document_of_sentence)
    )
    hazards = (
        np.bincount(bags.document_of_sentence, hazard(logits), len(bags.labels))
        + _LEAK_PROBABILITY
    )
    document_grad = 1 + bags.labels / np.expm1(-hazards)
    sentence_grad = document_grad[bags.document_of_sentence] * sigmoid(logits)
    return np.bincount(bags.features, sentence_grad[bags.sentences], len(weights))


def fit_weights(bags: Bags, prior: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Minimize log loss plus ``penalties @ (weights - prior) ** 2 / 2`` over non-negative weights with projected Adam."""
    weights, (first_moment, second_moment) = prior, np.zeros((2, len(prior)))
    for step in range(1, _ADAM_STEPS + 1):
        gradient = _gradient(bags, weights) + penalties * (weights - prior)
        first_moment += (1 - _DRIFT_MEMORY) * (gradient - first_moment)
        second_moment += (1 - _SPREAD_MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _DRIFT_MEMORY**step)
            / (np.sqrt(second_moment / (1 - _SPREAD_MEMORY**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - _LEARNING_RATE * (1 - step / _ADAM_STEPS) * direction, 0
        )
    return weights
