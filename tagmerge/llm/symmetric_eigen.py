"""Eigenvectors of a symmetric matrix by mixed-precision refinement.

A float32 decomposition gives the start. Each round then corrects all eigenvectors at once in
float64 with a few matrix products (Ogita and Aishima, "Iterative refinement for symmetric
eigenvalue decomposition", 2018), which about doubles the number of right digits. That
correction divides by the distance of two eigenvalues, so vectors whose eigenvalues lie too
close together are first turned within the space they span, by a decomposition of their own.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 12


def _state(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """What x lacks to be orthogonal, its products with a, eigenvalues, and the distance they need."""
    lack, products = np.eye(len(a)) - x.T @ x, x.T @ (a @ x)
    values = np.diag(products) / (1 - np.diag(lack))
    near = 2 * (np.linalg.norm(products - np.diag(values), 2) + np.linalg.norm(a, 2) * np.linalg.norm(lack, 2))
    return lack, products, values, near


def _turn_clusters(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Solve for the eigenvectors of close eigenvalues within their common space."""
    _, _, values, near = _state(a, x)
    order = np.argsort(values)
    x, values = x[:, order], values[order]
    for members in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > near) + 1):
        if len(members) > 1:
            basis, _ = np.linalg.qr(x[:, members])
            # Taking out the common part of the eigenvalues keeps the digits that tell them apart.
            middle = values[members].mean()
            inner = basis.T @ (a @ basis - middle * basis)
            x[:, members] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return x


def _correct(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    lack, products, values, near = _state(a, x)
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > near
    change = np.where(apart, (products + values[None, :] * lack) / np.where(apart, gap, 1), lack / 2)
    return x + x @ change, float(np.abs(change).max())


def decompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, to double precision."""
    scale = float(np.abs(matrix).max()) or 1.0
    a = (matrix + matrix.T) / (2 * scale)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    before = np.inf
    for _ in range(ROUNDS):
        x, change = _correct(a, _turn_clusters(a, x))
        if change >= before / 2 and change < 1e-10:
            break  # only rounding is left
        before = change
    x = _turn_clusters(a, x)
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # orthogonal to the last digit
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]
