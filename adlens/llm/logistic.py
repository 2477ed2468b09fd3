"""Logistic regression on small, bounded samples, fitted with NumPy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(
    rows: np.ndarray, cols: np.ndarray, values: np.ndarray, target: np.ndarray, width: int, l2: float = 1.0, steps: int = 200
) -> tuple[np.ndarray, float]:
    """Weights and intercept for sparse entries ``(rows, cols, values)`` and a
    0/1 (or soft) ``target``, by accelerated gradient descent with an L2
    penalty on the weights.  Without any row the model is all zero."""
    n = len(target)
    if n == 0:
        return np.zeros(width), 0.0
    # Per-weight curvature bound: |a_ij| times the row's absolute sum, over four.
    row_sum = np.bincount(rows, np.abs(values), n) + 1.0
    curve = np.bincount(cols, np.abs(values) * row_sum[rows], width) / 4 + l2
    curve0 = row_sum.sum() / 4
    rate = float(np.clip(target.mean(), 1e-6, 1 - 1e-6))
    w, b = np.zeros(width), float(np.log(rate / (1 - rate)))
    look_w, look_b, t = w, b, 1.0
    for _ in range(steps):
        error = sigmoid(np.bincount(rows, values * look_w[cols], n) + look_b) - target
        new_w = look_w - (np.bincount(cols, values * error[rows], width) + l2 * look_w) / curve
        new_b = look_b - error.sum() / curve0
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        look_w, look_b = new_w + (t - 1) / t_next * (new_w - w), new_b + (t - 1) / t_next * (new_b - b)
        w, b, t = new_w, new_b, t_next
    return w, b
