"""Logistic regression on a few features, fitted by Newton's method."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights, intercept last.  With one class only, the model answers near its share."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * x.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - guess) - penalty @ weights
        curve = (x * (guess * (1 - guess))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def apply_logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of features."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
