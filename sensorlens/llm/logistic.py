"""Logistic regression with soft labels on a feature matrix of bounded size."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """The weights that best explain ``labels`` between 0 and 1, where each row stands for ``counts`` rows.

    A squared penalty draws them towards ``prior``, which they equal if there are no rows. Newton's method
    is used, halving any step that does not lower the loss.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(np.float64)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
