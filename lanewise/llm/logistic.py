"""Logistic regression for small models fitted on aggregated counts or a bounded sample."""

import numpy as np

_MAX_ITERATIONS = 50
_MAX_STEP_SIZE = 2.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    stiffness: float,
) -> np.ndarray:
    """Fit MAP weights with Newton's method, using a Gaussian prior centred on `prior`.

    `stiffness` is the L2 regularization strength. Row i represents `sample_weights[i]`
    observations. Targets are probabilities, so soft labels are supported.
    """
    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (predicted - targets)) + stiffness * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        step = np.linalg.solve(hessian + stiffness * np.eye(len(weights)), gradient)
        step_size = np.abs(step).max()
        if step_size < 1e-6:
            break
        weights -= step * min(1.0, _MAX_STEP_SIZE / step_size)
    return weights
