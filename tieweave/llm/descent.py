"""Gradient descent for the small models in this package."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from tieweave.llm.arrays import sigmoid

# Assumed fraction of mislabelled examples.
LABEL_NOISE = 0.03

_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class, or zero if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def noisy_loss_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the log loss gradient under symmetric label noise. It vanishes for badly misclassified examples."""
    label_prob = sigmoid(np.where(labels == 1, logits, -logits))
    likelihood = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * label_prob
    magnitude = (1 - 2 * LABEL_NOISE) * label_prob * (1 - label_prob) / likelihood
    return np.where(labels == 1, -magnitude, magnitude)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place using Adam (Kingma and Ba, 2015) with linear learning rate decay to zero."""
    means = [np.zeros_like(p) for p in parameters]
    variances = [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            * (1 - _VARIANCE_MOMENTUM**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for parameter, gradient, mean, variance in zip(
            parameters, gradient_fn(), means, variances
        ):
            mean += (1 - _MOMENTUM) * (gradient - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * (gradient**2 - variance)
            parameter -= step_size * mean / (np.sqrt(variance) + 1e-8)
