"""Logistic regression for the bounded training samples of the corpus classifiers."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_weights(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float | np.ndarray,
    prior: float | np.ndarray = 0.0,
) -> np.ndarray:
    """Minimise log-loss plus ``penalty * (weight - prior) ** 2 / 2`` by damped Newton steps.

    Targets may be probabilities. A positive L2 penalty keeps the weights finite on any input.
    """
    penalties = np.broadcast_to(penalty, features.shape[1])

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return log_loss + penalties @ (weights - prior) ** 2 / 2

    weights = prior + np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - targets) + penalties * (
            weights - prior
        )
        scaled_features = (
            features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            scaled_features.T @ scaled_features + np.diag(penalties), gradient
        )
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
