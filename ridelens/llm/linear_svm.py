"""Linear support vector machines fitted by dual coordinate descent."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], positive: np.ndarray, size: int, cost: float = 1.0, epochs: int = 12) -> np.ndarray:
    """Weights that minimise half their squared length plus ``cost`` times the hinge losses.

    ``rows`` are sparse: the places of the features, each at most once, and
    their values. The last of the ``size + 1`` weights is the bias, the weight
    of a feature that is 1 in every row. Each step solves one row's dual
    variable exactly with the others held. Without rows all weights are 0.
    """
    weights = np.zeros(size + 1)
    signs = np.where(positive, 1.0, -1.0)
    squares = [float(v @ v) + 1.0 for _, v in rows]
    dual = np.zeros(len(rows))
    random = np.random.default_rng(5)
    for _ in range(epochs):
        for i in random.permutation(len(rows)).tolist():
            places, values = rows[i]
            sign = signs[i]
            slack = sign * (weights[places] @ values + weights[-1]) - 1.0
            new = min(max(dual[i] - slack / squares[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign
                dual[i] = new
                weights[places] += step * values
                weights[-1] += step
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


def fit_probability(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into chances of the positive class, by Newton's method.

    The targets are drawn in by one row of each class, so separable margins
    give a finite slope.
    """
    high, low = (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2)
    target = np.where(positive, high, low)
    x = np.stack([margins, np.ones(len(margins))], 1)
    at = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ at)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-6 * at)
        at -= np.clip(step, -5, 5)
    return float(at[0]), float(at[1])
