"""String kernels and the small linear solvers behind the text classifiers."""

from __future__ import annotations

import numpy as np


def char_codes(strings: list[str], width: int) -> np.ndarray:
    """Strings as rows of character codes, cut at ``width`` and padded with zeros."""
    return np.array(strings, dtype=f"U{width}").view(np.uint32).reshape(len(strings), width)


def subsequence_kernel(left: np.ndarray, right: np.ndarray, length: int = 3, decay: float = 0.7) -> np.ndarray:
    """Gap-weighted subsequence kernel of paired rows of character codes.

    Counts the common subsequences of ``length`` characters; each weighs ``decay`` to the number of
    characters it spans in both strings, so gaps and inserted characters cost a little, not all.
    """
    weight = ((left[:, :, None] == right[:, None, :]) & (left[:, :, None] != 0)).astype(np.float32) * decay**2

    def gaps(n: int) -> np.ndarray:
        apart = np.subtract.outer(np.arange(n), np.arange(n)) - 1
        return np.where(apart >= 0, np.float32(decay) ** np.maximum(apart, 0), 0).astype(np.float32)

    before_left, before_right = gaps(left.shape[1]), gaps(right.shape[1]).T
    paths = weight
    for _ in range(length - 1):
        paths = weight * (before_left @ paths @ before_right)
    return paths.sum(axis=(1, 2))


def nystrom_map(between_landmarks: np.ndarray) -> np.ndarray:
    """The matrix that turns kernel values with the landmarks into features."""
    values, vectors = np.linalg.eigh(between_landmarks)
    good = values > 1e-6 * values.max()
    return vectors[:, good] / np.sqrt(values[good])


def fit_svm(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-6, steps: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the support set.

    ``labels`` are -1 or 1; the last coefficient belongs to a constant feature.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = weights / weights.sum()
    coefficients = np.zeros(x.shape[1])
    support = np.ones(len(x), dtype=bool)
    for _ in range(steps):
        scaled = x[support] * weights[support, None]
        coefficients = np.linalg.solve(scaled.T @ x[support] + ridge * np.eye(x.shape[1]), scaled.T @ labels[support])
        now = labels * (x @ coefficients) < 1
        if (now == support).all():
            break
        support = now
    return coefficients


def fit_logistic(margins: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1 (Platt scaling)."""
    x = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        slope = x.T @ (p - labels) + ridge * coefficients
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        coefficients -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(coefficients[0]), float(coefficients[1])
