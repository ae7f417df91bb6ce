"""The largest eigenvalues of a symmetric matrix and their eigenvectors.

The matrix is brought to tridiagonal form by Householder reflections. Sturm
counts then bracket each wanted eigenvalue by bisection, and inverse iteration
gives its vector. The work is on one matrix of dimension by dimension, never
on rows of data.
"""

from __future__ import annotations

import numpy as np

CLUSTER = 1e-3
ITERATIONS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a = np.array(matrix, dtype=np.float64)
    n = len(a)
    reflections = []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length:
            v[0] += np.copysign(length, v[0])
            v /= np.linalg.norm(v)
            below = a[k + 1 :, k + 1 :]
            p = below @ v
            w = 2 * (p - (p @ v) * v)
            below -= np.outer(v, w) + np.outer(w, v)
            a[k + 1, k] = -np.copysign(length, a[k + 1, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, x: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are smaller than ``x``."""
    least = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    found, pivot = 0, 1.0
    for d, square in zip(diagonal.tolist(), [0.0, *(off**2).tolist()]):
        pivot = d - x - square / pivot
        if abs(pivot) < least:
            pivot = -least
        found += pivot < 0
    return found


def bisect(diagonal: np.ndarray, off: np.ndarray, place: int) -> float:
    """The eigenvalue with ``place`` smaller ones, to the last bits."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
    high += abs(high) * 1e-12 + 1e-300
    while True:
        middle = low + (high - low) / 2
        if middle in (low, high):
            return middle
        if count_below(diagonal, off, middle) > place:
            high = middle
        else:
            low = middle


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges; pivots that vanish become ``least``."""
    n = len(diagonal)
    main, b = (diagonal - shift).tolist(), right.tolist()
    upper, second = [*off.tolist(), 0.0], [0.0] * n
    for i, lower in enumerate(off.tolist()):
        if abs(main[i]) >= abs(lower):
            factor = lower / (main[i] or least)
            main[i + 1] -= factor * upper[i]
            b[i + 1] -= factor * b[i]
        else:
            factor = main[i] / lower
            main[i], upper[i], main[i + 1] = lower, main[i + 1], upper[i] - factor * main[i + 1]
            second[i], upper[i + 1] = upper[i + 1], -factor * upper[i + 1]
            b[i], b[i + 1] = b[i + 1], b[i] - factor * b[i + 1]
    x = [0.0] * (n + 2)
    for i in reversed(range(n)):
        pivot = main[i] if abs(main[i]) > least else least
        x[i] = (b[i] - upper[i] * x[i + 1] - second[i] * x[i + 2]) / pivot
    return np.array(x[:n])


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues (all, if fewer), largest first, and unit eigenvectors as columns.

    Vectors of eigenvalues that lie close together are kept at right angles to
    each other during the iteration, so repeated eigenvalues get a full set.
    """
    diagonal, off, reflections = tridiagonal(matrix)
    n = len(diagonal)
    size = float(np.abs(diagonal).max(initial=0) + 2 * np.abs(off).max(initial=0)) or 1.0
    values = [bisect(diagonal, off, n - 1 - i) for i in range(min(count, n))]
    start = np.random.Generator(np.random.PCG64(1))
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        close = [v for v, other in zip(vectors, values[:i]) if other - value <= CLUSTER * size]
        x = start.normal(size=n)
        for _ in range(ITERATIONS):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x), np.finfo(np.float64).eps * size)
            for v in close * 2:  # twice, as the first pass leaves rounding errors
                x -= (v @ x) * v
        vectors.append(x / np.linalg.norm(x))
    found = np.array(vectors).reshape(-1, n).T
    for k in reversed(range(len(reflections))):
        found[k + 1 :] -= 2 * np.outer(reflections[k], reflections[k] @ found[k + 1 :])
    return np.array(values), found
