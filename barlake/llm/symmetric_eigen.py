"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one. Counting the eigenvalues
below a number (a Sturm count) finds each of the largest by bisection, and inverse iteration
finds its vector. Vectors of close eigenvalues are kept at right angles to each other.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer than this share of the largest one are treated as a cluster.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the reflections that lead there."""
    a, reflections = np.array(matrix, dtype=np.float64), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, float((beside**2).max(initial=0)))
    pivot = diagonal[0] - points
    count = (pivot < 0).astype(np.int64)
    for d, b in zip(diagonal[1:].tolist(), (beside**2).tolist(), strict=True):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - points - b / pivot
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, in falling order, as exact as doubles allow."""
    around = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low = np.full(k, (diagonal - around).min())
    high = np.full(k, (diagonal + around).max())
    low, high = low - np.abs(low) * 1e-12, high + np.abs(high) * 1e-12
    rank = len(diagonal) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solved(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of the shifted tridiagonal system, rows swapped so that pivots stay large."""
    n = len(diagonal)
    one, two, three = (diagonal - shift).tolist(), [*beside.tolist(), 0.0], [0.0] * n
    x = right.tolist()
    for i in range(n - 1):
        below, next_one, next_two = float(beside[i]), one[i + 1], two[i + 1]
        if abs(below) > abs(one[i]):
            ratio = one[i] / below
            one[i], one[i + 1] = below, two[i] - ratio * next_one
            two[i], two[i + 1], three[i] = next_one, -ratio * next_two, next_two
            x[i], x[i + 1] = x[i + 1], x[i] - ratio * x[i + 1]
        else:
            one[i] = one[i] if abs(one[i]) > tiny else tiny
            ratio = below / one[i]
            one[i + 1] -= ratio * two[i]
            x[i + 1] -= ratio * x[i]
    for i in range(n - 1, -1, -1):
        after = (two[i] * x[i + 1] if i + 1 < n else 0.0) + (three[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - after) / (one[i] if abs(one[i]) > tiny else tiny)
    return np.array(x)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order, and their unit eigenvectors as columns."""
    k = min(k, len(matrix))
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    diagonal, beside, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, k)
    size = float(np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)) or 1.0
    vectors, first = np.zeros((len(matrix), k)), 0
    start = np.random.default_rng(0)
    for i in range(k):
        if i and values[i - 1] - values[i] > CLOSE * size:
            first = i
        x = start.standard_normal(len(matrix))
        for _ in range(5):
            # A large solution is scaled down at once, so it cannot overflow.
            x = _solved(diagonal, beside, float(values[i]), x / np.linalg.norm(x), np.finfo(float).eps * size)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[:, first:i] @ (vectors[:, first:i].T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    for at, v in reversed(list(enumerate(reflections))):
        vectors[at + 1 :] -= 2 * np.outer(v, v @ vectors[at + 1 :])
    return values * scale, vectors
