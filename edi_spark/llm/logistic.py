"""A small logistic model, fitted on the driver to a bounded sample of feature rows."""

from __future__ import annotations

import numpy as np


def _design(rows: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(rows), 1)), rows])


def probability(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of features."""
    return 1 / (1 + np.exp(-np.clip(_design(rows) @ weights, -30, 30)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (intercept first) by Newton's method with a squared penalty on all but the intercept.

    With no rows all weights are 0, which gives probability 0.5.
    """
    design = _design(rows)
    weights = np.zeros(design.shape[1])
    ridge = penalty * np.eye(len(weights))
    ridge[0, 0] = 1e-3
    for _ in range(steps):
        p = probability(weights, rows)
        gradient = design.T @ (labels - p) - ridge @ weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(curve, gradient)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights
