"""Operations on batches of dense vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def extract_vector_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the ``vector`` column as a float64 matrix."""
    return to_matrix(batch["vector"]).astype(np.float64)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right to match Spark's results bit for bit."""
    total = np.zeros(len(a))
    for products in (a * b).T:
        total += products
    return total


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.sqrt(row_dot_products(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def scatter_add_rows(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum each ``matrix[sources[i]]`` into row ``targets[i]`` of an output with ``n_rows`` rows, column by column."""
    return np.array(
        [np.bincount(targets, column[sources], n_rows) for column in matrix.T],
        dtype=np.float64,
    ).T


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` highest scores, or of all scores if there are fewer."""
    k = min(k, scores.shape[1])
    return (
        np.repeat(np.arange(len(scores)), k),
        np.argpartition(scores, -k, axis=1)[:, -k:].ravel(),
    )


def pairwise_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance between every row of ``a`` and every row of ``b``."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (
        np.einsum("ij,ij->i", a, a)[:, None] - 2 * a @ b.T + np.einsum("ij,ij->i", b, b)
    )


def k_means(points: np.ndarray, n_clusters: int, n_iterations: int = 8) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids. The centroid of an empty cluster is left unchanged."""
    centroids = points[
        np.random.default_rng(len(points)).permutation(len(points))[:n_clusters]
    ].astype(np.float64)
    for _ in range(n_iterations):
        membership = (
            pairwise_squared_distances(points, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        non_empty = membership.any(axis=1)
        centroids[non_empty] = (
            membership[non_empty].astype(np.float64)
            @ points
            / membership[non_empty].sum(axis=1, keepdims=True)
        )
    return centroids
