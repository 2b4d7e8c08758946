"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has the eigenvalues 1 and -1, for those above and
below the shift.  It gives the projector on either side, whose ranges split the matrix
into two smaller ones.  The factor comes from the dynamically weighted Halley iteration
in its inverse-free form, which needs only QR factorisations.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor U of ``matrix`` = U H, with H positive semi-definite."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # a singular value below this bound only costs a few more steps
    low, unit = EPS, np.eye(size)
    for _ in range(40):
        square = low * low
        root = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + root) + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, unit]))[0]
        step = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        moved, x = np.linalg.norm(step - x), (step + step.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        if 1 - low < 10 * EPS and moved < np.cbrt(EPS):
            break
    return x


def _split(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, int, float]:
    """An orthogonal basis, the size of its part above ``shift``, and how far the parts still mix."""
    size = len(matrix)
    projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    above = int(round(np.trace(projector)))
    if not 0 < above < size:
        return np.eye(size), above, np.inf
    start = np.random.default_rng(size).standard_normal((size, above))
    for _ in range(2):
        start = np.linalg.qr(projector @ start)[0]
    basis = np.linalg.qr(start, mode="complete")[0]
    return basis, above, float(np.linalg.norm(basis[:, above:].T @ matrix @ basis[:, :above]))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns."""
    noise = 4 * EPS * np.linalg.norm(matrix)

    def solve(part: np.ndarray) -> np.ndarray:
        size = len(part)
        part = (part + part.T) / 2
        if size == 1 or np.linalg.norm(part - np.trace(part) / size * np.eye(size)) <= noise * size:
            return np.eye(size)
        # the mean lies between the outermost eigenvalues; one equal to it would belong to neither side
        middle, spread = np.trace(part) / size, np.linalg.norm(part - np.trace(part) / size * np.eye(size)) / size
        tries = [_split(part, shift) for shift in (float(np.median(np.diag(part))), middle)]
        tries = [t for t in tries if t[2] <= 32 * noise * size] or tries + [
            _split(part, middle + f * spread) for f in (-0.37, 0.31, -0.11, 0.07)]
        basis, above, mixed = min(tries, key=lambda t: (t[2] > 32 * noise * size, abs(2 * t[1] - size), t[2]))
        if not np.isfinite(mixed):
            return np.eye(size)
        upper, lower = basis[:, :above], basis[:, above:]
        return np.hstack([upper @ solve(upper.T @ part @ upper), lower @ solve(lower.T @ part @ lower)])

    vectors = solve(matrix)
    values = np.einsum("ji,jk,ki->i", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
