"""Linear SVM training by dual coordinate descent (Hsieh et al., 2008), with Platt scaling (Platt, 1999)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The unique column indices and the values of an example's non-zero features.
SparseRow = tuple[np.ndarray, np.ndarray]

_TOLERANCE = 0.05
_MAX_EPOCHS = 200


def fit_hinge(
    rows: Sequence[SparseRow],
    is_positive: np.ndarray,
    n_features: int,
    cost: float,
    seed: int = 0,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise half their squared norm plus ``cost`` times the total hinge loss.

    Each step solves for one example's dual variable within [0, cost]. Training stops when all projected
    gradients are below the tolerance, or after ``_MAX_EPOCHS`` epochs.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(seed)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            active_weights = weights.take(indices)
            gradient = signs[i] * (float(active_weights @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (dual - duals[i]) * signs[i]:
                weights.put(indices, active_weights + step * values)
                bias += step
                duals[i], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds (Platt scaling).

    Targets are smoothed using the class counts, so the result is finite even for separable, small or empty inputs.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # A quarter of the Gram matrix is a global upper bound on the Hessian, so every step decreases the loss.
    update_matrix = np.linalg.pinv(design.T @ design / 4) @ design.T
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients += update_matrix @ (targets - sigmoid(design @ coefficients))
    return float(coefficients[0]), float(coefficients[1])
