"""Compute eigenvectors of a symmetric matrix in single precision and refine them to double.

Implements Ogita and Aishima, "Iterative Refinement for Symmetric Eigenvalue
Decomposition", parts I (2018) and II (2019, clustered eigenvalues).
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps
# Convergence is quadratic, so two or three iterations are usually enough.
MAX_ITERATIONS = 12
# Eigenvalues within this multiple of the error are clustered, which keeps corrections small.
CLUSTER_SEPARATION = 16


def _compute_correction(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list, float]:
    """Return the correction E, the eigenvalue clusters and the error of the current vectors X.

    X + XE is closer to the true eigenvectors. Within a cluster, E only orthogonalizes the vectors.
    """
    residual = np.eye(len(vectors)) - vectors.T @ vectors
    rotated = vectors.T @ matrix @ vectors
    rotated = (rotated + rotated.T) / 2
    values = np.diag(rotated) / (1 - np.diag(residual))
    error = np.linalg.norm(rotated - np.diag(values)) + abs(
        values
    ).max() * np.linalg.norm(residual)

    order = np.argsort(values)
    noise_floor = EPSILON * abs(values).max()
    is_cluster_start = np.append(
        False, np.diff(values[order]) > CLUSTER_SEPARATION * max(error, noise_floor)
    )
    cluster_ids = np.cumsum(is_cluster_start)[np.argsort(order)]
    is_separated = cluster_ids != cluster_ids[:, None]
    correction = np.divide(
        rotated + values * residual,
        values - values[:, None],
        out=residual / 2,
        where=is_separated,
    )
    return correction, np.split(order, np.flatnonzero(is_cluster_start)), error


def _compute_eigenvectors(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    """Return orthonormal eigenvectors as columns, treating entries within `tolerance` as noise."""
    scale = abs(matrix).max(initial=0)
    if scale <= tolerance:
        return np.eye(len(matrix))
    matrix = matrix / scale
    tolerance = tolerance / scale
    roundoff_bound = 4 * len(matrix) * EPSILON * np.linalg.norm(matrix)
    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    for _ in range(MAX_ITERATIONS):
        correction, clusters, error = _compute_correction(matrix, vectors)
        if error <= roundoff_bound:
            return vectors
        vectors += vectors @ correction
        for indices in (cluster for cluster in clusters if len(cluster) > 1):
            # Shift by the cluster mean so close eigenvalues are distinguishable in single precision.
            basis = vectors[:, indices]
            image = matrix @ basis
            block = basis.T @ (
                image - np.vdot(basis, image) / np.vdot(basis, basis) * basis
            )
            vectors[:, indices] = basis @ _compute_eigenvectors(
                (block + block.T) / 2, tolerance
            )
    raise ArithmeticError(f"the eigenvectors still have an error of {error:.1e}")


def refined_eigh(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not np.isfinite(matrix).all():
        raise OverflowError("the matrix has entries beyond the range of a double")
    vectors = _compute_eigenvectors(matrix, EPSILON * abs(matrix).max(initial=0))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    signs = np.sign([column[abs(column).argmax()] for column in vectors.T])
    order = np.argsort(-values, kind="stable")
    return values[order], (vectors * signs)[:, order]
