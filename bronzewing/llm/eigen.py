"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory.

The matrix is reduced to three diagonals by Householder reflections. Counting sign changes
(Sturm sequences) tells how many eigenvalues lie below a number, so bisection finds
each of them to full precision. Inverse iteration gives the vectors; those of eigenvalues that
lie close together are made orthogonal in every step.
"""

from __future__ import annotations

import numpy as np

BISECTIONS = 110  # halvings after which the bounds of a double no longer change
CLUSTER = 1e-3  # eigenvalues closer than this share of the matrix's norm form a cluster
STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, basis) with matrix = basis @ T @ basis.T."""
    a, n = matrix.copy(), len(matrix)
    basis = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += norm if v[0] >= 0 else -norm
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, :]
        rest -= 2 * np.outer(v, v @ rest)
        rest = a[:, k + 1 :]
        rest -= 2 * np.outer(rest @ v, v)
        rest = basis[:, k + 1 :]
        rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point."""
    tiny = np.finfo(float).tiny ** 0.5
    squares = np.concatenate([[0.0], off**2])
    pivot, below = np.ones(len(points)), np.zeros(len(points), dtype=int)
    for d, square in zip(diagonal, squares, strict=True):
        pivot = d - points - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling."""
    n = len(diagonal)
    radius = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    low, high = np.full(k, (diagonal - radius).min()), np.full(k, (diagonal + radius).max())
    target = n - np.arange(k)  # the largest eigenvalue has n - 1 others below it
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        above = count_below(diagonal, off, middle) >= target
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, small: float) -> np.ndarray:
    """Solve the tridiagonal system by elimination with row exchanges; zero pivots become small."""
    n, b = len(diagonal), right.copy()
    d, up, up2 = diagonal.copy(), np.concatenate([off, [0.0]]), np.zeros(n)
    for i in range(n - 1):
        low, following = off[i], (off[i], d[i + 1], up[i + 1])
        if abs(low) > abs(d[i]):
            factor = d[i] / low
            d[i + 1], up[i + 1] = up[i] - factor * following[1], -factor * following[2]
            d[i], up[i], up2[i] = following
            b[i], b[i + 1] = b[i + 1], b[i] - factor * b[i + 1]
        else:
            d[i] = d[i] if abs(d[i]) > small else small
            factor = low / d[i]
            d[i + 1] -= factor * up[i]
            b[i + 1] -= factor * b[i]
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        pivot = d[i] if abs(d[i]) > small else small
        x[i] = (b[i] - up[i] * x[i + 1] - up2[i] * x[i + 2]) / pivot
    return x[:n]


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the k largest eigenvalues, falling, and unit eigenvectors as columns."""
    diagonal, off, basis = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0), np.finfo(float).tiny)
    small, pick = norm * np.finfo(float).eps, np.random.default_rng(0)
    vectors = np.zeros((len(diagonal), k))
    first = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * norm:
            first = j
        near = vectors[:, first:j]
        v = pick.standard_normal(len(diagonal))
        for _ in range(STEPS):
            v = _solve(diagonal - value, off, v / np.linalg.norm(v), small)
            v /= np.abs(v).max()
            for _ in range(2):
                v -= near @ (near.T @ v)
        vectors[:, j] = v / np.linalg.norm(v)
    return values, basis @ vectors
