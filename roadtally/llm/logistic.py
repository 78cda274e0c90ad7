"""Logistic regression on a bounded sample."""

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit MAP weights with damped Newton steps, using a Gaussian prior with mean `prior` and precision `ridge`."""
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + ridge / 2 * np.sum((weights - prior) ** 2)
        )

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + ridge * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
