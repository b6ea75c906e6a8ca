"""Plain NumPy versions of the models, used as brute-force checks."""

from __future__ import annotations

import numpy as np


def newton_logistic(X: np.ndarray, y: np.ndarray, C: float, fit_intercept: bool, w: np.ndarray | None = None, iters: int = 100) -> np.ndarray:
    """Minimize C * sum w (ln(1+e^m) - y m) + |b|^2/2 (intercept unpenalized, first)."""
    n = X.shape[0]
    Z = np.hstack([np.ones((n, 1)), X]) if fit_intercept else X
    w = np.ones(n) if w is None else w
    pen = np.ones(Z.shape[1])
    if fit_intercept:
        pen[0] = 0.0
    b = np.zeros(Z.shape[1])
    for _ in range(iters):
        m = Z @ b
        p = 1 / (1 + np.exp(-m))
        g = C * Z.T @ (w * (p - y)) + pen * b
        H = C * (Z * (w * p * (1 - p))[:, None]).T @ Z + np.diag(pen)
        step = np.linalg.solve(H, g)
        b = b - step
        if np.abs(step).max() < 1e-13:
            break
    return b
