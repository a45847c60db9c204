"""NumPy routines for fitting small models on a size-bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int = 400,
) -> np.ndarray:
    """Optimise ``initial_weights`` with Adam, decaying the learning rate linearly to zero."""
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights -= 0.2 * (1 - step / steps) * direction
    return weights


def fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit MAP weights under a unit-variance Gaussian prior with mean ``prior`` (default zero)."""
    prior_mean = np.zeros(features.shape[1]) if prior is None else prior

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            (sample_weights * (sigmoid(features @ weights) - labels)) @ features
            + weights
            - prior_mean
        )

    return minimise_with_adam(compute_gradient, prior_mean)
