"""Eigenvectors of a symmetric matrix by spectral divide and conquer over polar decompositions.

The polar factor of ``matrix - shift * I`` has the eigenvalues +1 and -1, so with the identity
it gives the projector on all eigenvectors above the shift. Bases of that space and of its
complement split the matrix into two smaller ones, which are divided in the same way.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    ``low`` bounds the smallest singular value from below and grows with every step; the
    weights that follow from it need at most about six steps for any condition number.
    """
    x, low = matrix / np.linalg.norm(matrix), EPSILON
    size = len(matrix)
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        moved, x = np.linalg.norm(after - x), after
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        if moved < 100 * size * EPSILON:
            break
    return x


def _split(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the eigenvectors above and below ``shift``, or None if it does not part them."""
    size = len(matrix)
    projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    above = round(float(np.trace(projector)))
    if not 0 < above < size:
        return None
    start = np.random.default_rng(size).normal(size=(size, above))
    basis = projector @ np.linalg.qr(projector @ start)[0]
    q, _ = np.linalg.qr(basis, mode="complete")
    upper, lower = q[:, :above], q[:, above:]
    # An eigenvalue too close to the shift lies in neither space, which leaves a coupling.
    if np.linalg.norm(lower.T @ matrix @ upper) > 100 * size * EPSILON * np.linalg.norm(matrix):
        return None
    return upper, lower


def symmetric_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down, and their unit eigenvectors as columns.

    Equal eigenvalues get some orthonormal basis of their space.
    """
    values, vectors = _divided(np.asarray(matrix, dtype=float), float(np.linalg.norm(matrix)))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _divided(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    size, centre = len(matrix), float(np.trace(matrix)) / max(len(matrix), 1)
    spread = float(np.linalg.norm(matrix - centre * np.eye(size)))
    if size <= 1 or spread <= size * EPSILON * scale:
        return np.diag(matrix).copy(), np.eye(size)
    # Some eigenvalue lies on either side of their mean; another shift helps where one lies on it.
    for part in (0.0, 0.1, -0.1, 0.03, -0.03, 0.2, -0.2):
        found = _split(matrix, centre + part * spread / size)
        if found:
            break
    else:
        raise ArithmeticError("no shift parts the eigenvalues")
    pairs = []
    for basis in found:
        inner = basis.T @ matrix @ basis
        values, vectors = _divided((inner + inner.T) / 2, scale)
        pairs.append((values, basis @ vectors))
    return np.concatenate([v for v, _ in pairs]), np.hstack([v for _, v in pairs])
