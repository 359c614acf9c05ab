"""Logistic regression for samples that fit one machine."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_dense(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1e-3,
              steps: int = 25, even: np.ndarray | None = None) -> np.ndarray:
    """Coefficients, intercept last, by Newton steps on the ridge-penalised loss.

    Each row of ``even`` is a direction along which the score should not change;
    half the square of every change is added to the loss.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.ones(len(x)) if weights is None else weights
    penalty = ridge * len(x) * np.r_[np.ones(x.shape[1] - 1), 1e-6]
    flat = np.zeros((x.shape[1], x.shape[1]))
    if even is not None and len(even):
        flat[:-1, :-1] = even.T @ even
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        slope = x.T @ (weights * (p - y)) + penalty * beta + flat @ beta
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty + 1e-9) + flat
        step = np.linalg.solve(curve, slope)
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def predict_dense(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Log-odds of the positive label."""
    return x @ beta[:-1] + beta[-1]


def fit_sparse(rows: np.ndarray, columns: np.ndarray, y: np.ndarray, width: int, ridge: np.ndarray | float = 1e-3,
               even: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None, steps: int = 20) -> np.ndarray:
    """Like :func:`fit_dense`, for ``width`` binary features of which few are set in each row.

    ``rows`` and ``columns`` name the cells that are 1.  ``even`` holds the rows,
    columns and values of the directions along which the score should not change.
    ``ridge`` may differ between features.  The Newton steps are solved by
    conjugate gradients.
    """
    cells = [(rows, columns, None)] + ([even] if even is not None and len(even[0]) else [])
    sizes = [len(y)] + [int(part[0].max()) + 1 for part in cells[1:]]

    def scores(k: int, beta: np.ndarray) -> np.ndarray:
        own, column, value = cells[k]
        part = beta[column] if value is None else beta[column] * value
        return np.bincount(own, part, sizes[k])

    def back(k: int, rated: np.ndarray) -> np.ndarray:
        own, column, value = cells[k]
        return np.bincount(column, rated[own] if value is None else rated[own] * value, width)

    penalty = ridge * len(y)
    beta, base = np.zeros(width), 0.0
    squares = np.bincount(even[1], even[2] ** 2, width) if len(cells) > 1 else 0.0
    for _ in range(steps):
        p = sigmoid(scores(0, beta) + base)
        curve = np.maximum(p * (1 - p), 1e-6)
        slope = back(0, p - y) + penalty * beta
        if len(cells) > 1:
            slope += back(1, scores(1, beta))
        slope = np.append(slope, (p - y).sum())

        def bend(step: np.ndarray) -> np.ndarray:
            rated = curve * (scores(0, step[:-1]) + step[-1])
            found = back(0, rated) + penalty * step[:-1]
            if len(cells) > 1:
                found += back(1, scores(1, step[:-1]))
            return np.append(found, rated.sum())

        scale = 1 / np.append(back(0, curve) + penalty + squares, curve.sum())
        step, rest = np.zeros(width + 1), slope.copy()
        way = scale * rest
        size = first = rest @ way
        for _ in range(40):
            if size <= 1e-4 * first or first <= 1e-12:
                break
            bent = bend(way)
            length = size / (way @ bent)
            step += length * way
            rest -= length * bent
            near = scale * rest
            size, before = rest @ near, size
            way = near + size / before * way
        beta, base = beta - step[:-1], base - step[-1]
        if np.abs(step).max() < 1e-3:
            break
    return np.append(beta, base)
