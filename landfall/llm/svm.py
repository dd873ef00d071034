"""Linear support vector machines for small training sets, and scores between 0 and 1 from them."""

from __future__ import annotations

import numpy as np


def fit_svm(
    rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200
) -> np.ndarray:
    """Weights, the last one for the constant, that minimise the squared hinge loss.

    Both classes count alike, whatever their sizes. Accelerated gradient descent on all rows.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    rate = rows.dtype.type(1 / (2 * float((share * (rows**2).sum(1)).sum()) + penalty))
    sign, share = sign.astype(rows.dtype), share.astype(rows.dtype)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        gradient = rows.dtype.type(penalty) * ahead - 2 * (share * sign * slack) @ rows
        new = ahead - rate * gradient
        ahead = new + rows.dtype.type(step / (step + 3)) * (new - weights)
        weights = new
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
