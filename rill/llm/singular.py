"""Singular values and right vectors of a triangular factor, by qd iterations.

The factor is brought to upper bidiagonal form by Householder reflections.  The differential qd
algorithm with shifts (dqds) then finds the squared singular values to high relative accuracy,
small ones included.  A twisted factorisation for each of them gives its vector: the tridiagonal
matrix is factored from the top and from the bottom, and where the two meet with the least
remainder the vector can be solved outwards without loss.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY_SQUARE = (100 * _EPS) ** 2
# Singular values closer than this, in relative terms, get vectors made orthogonal to each other.
_CLOSE = 1e-3


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, with r = U B V' for orthogonal U and V."""
    size = r.shape[1]
    a = np.zeros((size, size))
    a[: len(r)] = r
    v = np.eye(size)
    for k in range(size):
        w = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(w, 2 * (w @ a[k:, k:]))
        if k < size - 2:
            w = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ w, 2 * w)
            v[:, k + 1 :] -= np.outer(v[:, k + 1 :] @ w, 2 * w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection leaves only the first entry of x; zeros if x is zero."""
    w = x.copy()
    w[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(w)
    return w / length if length else w


def _transform(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd step that lowers all values by the shift; None if it exceeds the least."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if d < 0 or new_q[i] <= 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def qd_values(q: np.ndarray, e: np.ndarray, lowered: float = 0.0) -> list[float]:
    """Squared singular values from the squared diagonals, which were ``lowered`` so far."""
    found = []
    while len(q):
        apart = np.flatnonzero(e <= _TINY_SQUARE * (lowered + q[:-1]))
        if len(apart) or len(q) == 1:
            split = int(apart[-1]) + 1 if len(apart) else 0
            part = q[split:]
            found += [lowered + part[0]] if len(part) == 1 else qd_values(part, e[split:], lowered)
            q, e = q[:split], e[: max(split - 1, 0)]
            continue
        # The lower value of the last two rows is close to the least of all, but may exceed it.
        a, b = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
        shift = max((a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(q[-2] * e[-1])), 0.0) * (1 - 8 * _EPS)
        least = shift / 256
        while (step := _transform(q, e, shift)) is None:
            if shift == 0:  # a zero on the diagonal: the values are what they are but for rounding
                q = np.maximum(q, _EPS * _EPS * (lowered + q.max()) + np.finfo(float).tiny)
            shift = shift / 2 if shift > least else 0.0
        (q, e), lowered = step, lowered + shift
    return found


def _twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """A vector z with B'Bz = value z, for an upper bidiagonal B without zeros in ``upper``."""
    size, tiny = len(diagonal), np.finfo(float).tiny / _EPS**2

    def safe(pivot: float) -> float:
        return pivot if abs(pivot) > tiny else tiny

    down, up = np.empty(size), np.empty(size)  # pivots of the factorisations from the top and from the bottom
    rest = np.empty(size)  # what is left where both meet
    s = -value
    for i in range(size):
        down[i], rest[i] = safe(diagonal[i] ** 2 + s), s + value
        if i < size - 1:
            s = upper[i] ** 2 * s / down[i] - value
    p = diagonal[-1] ** 2 - value
    rest[-1] += p
    for i in range(size - 1, 0, -1):
        up[i] = safe(upper[i - 1] ** 2 + p)
        p = p * diagonal[i - 1] ** 2 / up[i] - value
        rest[i - 1] += p
    twist = int(np.argmin(np.abs(rest)))
    z, beside = np.zeros(size), diagonal[:-1] * upper
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -beside[i] / down[i] * z[i + 1]
    for i in range(twist + 1, size):
        z[i] = -beside[i - 1] / up[i] * z[i - 1]
    return z / np.linalg.norm(z)


def principal_vectors(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of a triangular factor, and their right vectors as columns.

    Fewer come back if the factor's rank is lower.  Vectors of equal values are any orthogonal
    ones of their space.
    """
    diagonal, upper, v = bidiagonalise(r)
    limit = _EPS * max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    found = []
    bounds = [0, *(np.flatnonzero(np.abs(upper) <= limit) + 1), len(diagonal)]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        for value in qd_values(diagonal[a:b] ** 2, upper[a : b - 1] ** 2):
            found.append((value, a, b))
    found = [f for f in sorted(found, reverse=True)[:count] if np.sqrt(max(f[0], 0)) > limit * len(diagonal)]
    vectors = np.zeros((len(diagonal), len(found)))
    for k, (value, a, b) in enumerate(found):
        z = np.zeros(len(diagonal))
        z[a:b] = _twisted_vector(diagonal[a:b], upper[a : b - 1], value)
        close = [j for j in range(k) if found[j][0] - value < _CLOSE * value]
        vectors[:, k] = _apart_from(z, vectors[:, close], diagonal, upper, value) if close else z
    return np.sqrt([f[0] for f in found]), v @ vectors


def _apart_from(z: np.ndarray, others: np.ndarray, diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """z made orthogonal to the vectors of close values, or another vector of its value if z is one of them."""
    b = np.diag(diagonal) + np.diag(upper, 1)
    moved = b.T @ b - value * (1 + 4 * _EPS) * np.eye(len(z))
    for attempt in range(4):
        z = z - others @ (others.T @ z)
        length = np.linalg.norm(z)
        if length > 0.5:
            break
        start = np.random.default_rng(attempt).normal(size=len(z))
        z = np.linalg.solve(moved, start - others @ (others.T @ start))
        z /= np.linalg.norm(z)
    z = z / length
    z -= others @ (others.T @ z)
    return z / np.linalg.norm(z)
