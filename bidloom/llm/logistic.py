"""Logistic regression on a sample that fits in memory."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimize log loss plus ``l2_penalty / 2`` times their squared distance from ``prior``."""
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ) + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + l2_penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-4:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
