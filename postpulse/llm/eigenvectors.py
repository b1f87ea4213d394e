"""Symmetric eigendecomposition, computed in single precision and refined to double precision.

Uses the iterative refinement of Ogita and Aishima (2018, 2019). Each step takes four matrix
products and converges quadratically. It cannot resolve eigenvalues closer than the current error,
so each such cluster is projected out, shifted to zero to widen its relative gaps, and solved
separately.
"""

import numpy as np

MACHINE_EPSILON = np.finfo(np.float64).eps
MAX_STEPS = 20

# Eigenvalues form a cluster if their gap is below this fraction of the largest eigenvalue.
CLUSTER_GAP = 1e-5


def single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Return float32 eigenvectors as columns, in ascending eigenvalue order.

    The matrix is scaled first to keep its entries within float32 range.
    """
    return np.linalg.eigh(
        (matrix / np.abs(matrix).max()).astype(np.float32)
    ).eigenvectors


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def refinement_step(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return refined eigenvectors and their cluster ids. Within a cluster, only orthonormalize."""
    gram_residual = np.eye(len(vectors)) - _symmetrize(vectors.T @ vectors)
    projected = _symmetrize(vectors.T @ matrix @ vectors)
    values = np.diag(projected) / (1 - np.diag(gram_residual))
    norm = np.abs(values).max()
    error = np.linalg.norm(projected - np.diag(values)) + norm * np.linalg.norm(
        gram_residual
    )

    order = np.argsort(values)
    clusters = np.zeros(len(values), np.int64)
    clusters[order[1:]] = np.cumsum(
        np.diff(values[order]) > max(2 * error, CLUSTER_GAP * norm)
    )
    correction = gram_residual / 2
    cross_cluster = clusters != clusters[:, None]
    np.divide(
        projected + gram_residual * values,
        values - values[:, None],
        out=correction,
        where=cross_cluster,
    )
    return vectors + vectors @ correction, clusters


def _eigenvectors(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    """Compute eigenvectors, accepting any basis for eigenvalues equal within ``tolerance``."""
    identity = np.eye(len(matrix))
    shifted = matrix - np.diag(matrix).mean() * identity
    if np.abs(shifted).max() <= tolerance:
        return identity
    vectors = single_precision_eigenvectors(shifted).astype(np.float64)
    for _ in range(MAX_STEPS):
        prev_vectors, (vectors, clusters) = vectors, refinement_step(shifted, vectors)
        if np.linalg.norm(vectors - prev_vectors) ** 2 <= MACHINE_EPSILON:
            break
    for cluster in np.flatnonzero(np.bincount(clusters) > 1):
        basis = vectors[:, clusters == cluster]
        rotation = _eigenvectors(_symmetrize(basis.T @ shifted @ basis), tolerance)
        vectors[:, clusters == cluster] = basis @ rotation
    return vectors


def refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are normalized so the largest-magnitude entry of each vector is positive.
    """
    vectors = _eigenvectors(matrix, MACHINE_EPSILON * np.abs(matrix).max())
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
