"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections bring the matrix to tridiagonal form. There the number of
eigenvalues above a point is a count of signs (Sturm), so bisection finds the
leading ones and no others. Inverse iteration gives their vectors; vectors whose
eigenvalues nearly agree are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLUSTER = 1e-3  # eigenvalues closer than this share of the norm are orthogonalised together


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of ``H matrix H'``, and the reflections that make up ``H``."""
    a = np.array(matrix, float)
    size = len(a)
    reflections = []
    for k in range(size - 2):
        v = np.zeros(size)
        v[k + 1 :] = a[k + 1 :, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        length = np.linalg.norm(v)
        if length:
            v /= length
            w = a @ v
            w -= (v @ w) * v
            a -= 2 * (np.outer(v, w) + np.outer(w, v))
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_above(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie above each point."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    pivot = diagonal[0] - points
    count = (pivot > 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - points - e * e / pivot
        count += pivot > 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` greatest eigenvalues, falling, each by bisection of an interval that holds all."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(wanted, (diagonal - reach).min())
    high = np.full(wanted, (diagonal + reach).max())
    margin = EPS * max(abs(low[0]), abs(high[0]), np.finfo(float).tiny)
    low, high = low - margin, high + margin
    rank = np.arange(wanted)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= margin / 4)):
            return middle
        above = count_above(diagonal, off, middle) > rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges."""
    size = len(diagonal)
    main, first, second = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * size
    below, x = off.tolist(), right.tolist()
    for i in range(size - 1):
        low, next_main, next_first = below[i], main[i + 1], first[i + 1]
        if abs(low) > abs(main[i]):
            factor = main[i] / low
            main[i + 1], first[i + 1] = first[i] - factor * next_main, -factor * next_first
            main[i], first[i], second[i] = low, next_main, next_first
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = low / (main[i] or tiny)
            main[i + 1] = next_main - factor * first[i]
            x[i + 1] -= factor * x[i]
    for i in reversed(range(size)):
        if i + 1 < size:
            x[i] -= first[i] * x[i + 1]
        if i + 2 < size:
            x[i] -= second[i] * x[i + 2]
        x[i] /= main[i] if abs(main[i]) > tiny else tiny
    return np.array(x)


def leading_eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One unit vector a row for each of the falling ``values``, by inverse iteration."""
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0) or 1.0
    random = np.random.default_rng(0)
    vectors = np.zeros((len(values), len(diagonal)))
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * norm:
            cluster = i
        x = random.standard_normal(len(diagonal))
        for _ in range(4):
            x = _solve_shifted(diagonal, off, value, x / np.linalg.norm(x), EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):  # once more removes what rounding left
                x -= vectors[cluster:i].T @ (vectors[cluster:i] @ x)
        vectors[i] = x / np.linalg.norm(x)
    return vectors


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit vectors as rows.

    Each vector's entry of greatest size is positive. ``wanted`` may exceed the size
    of the matrix, which then gives all its pairs.
    """
    wanted = min(wanted, len(matrix))
    if not wanted:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, wanted)
    vectors = leading_eigenvectors(diagonal, off, values)
    for v in reversed(reflections):
        vectors -= 2 * np.outer(vectors @ v, v)
    greatest = np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1)
    return values, vectors * np.sign(greatest)
