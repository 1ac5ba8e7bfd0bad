"""NumPy distance kernels that a task runs on one block of points.

Spark's array functions are interpreted element by element, which makes them far too slow for
comparing every point with every center.
"""

from __future__ import annotations

import numpy as np

MAX_SCORES_AT_ONCE = 1 << 20


def chunk_slices(n_points: int, n_centers: int) -> list[slice]:
    """Split the points into slices whose point-to-center distance matrix fits in memory."""
    chunk_size = max(1, MAX_SCORES_AT_ONCE // max(n_centers, 1))
    return [
        slice(start, start + chunk_size) for start in range(0, n_points, chunk_size)
    ]


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return squared row norms, summed left to right so equal rows give bit-identical results."""
    return np.cumsum(rows * rows, axis=1)[:, -1]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per point and one column per center."""
    if 0 < len(points) < len(centers):
        return squared_distances(centers, points).T
    return np.column_stack([squared_norms(points - center) for center in centers])


def _nearest_in_chunk(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    # A matrix product ranks the centers quickly but introduces rounding error. Recompute distances
    # directly wherever that error could change the nearest center, including exact ties.
    center_norms = squared_norms(centers)
    scores = center_norms[:, None] - 2.0 * (centers @ points.T)
    magnitude = np.einsum("ij,ij->i", points, points) + center_norms.max()
    error_bound = 8.0 * (points.shape[1] + 2) * np.finfo(float).eps * magnitude
    indices = scores.argmin(axis=0)
    is_ambiguous = (scores > scores.min(axis=0) + error_bound).sum(axis=0) < len(
        centers
    ) - 1
    if is_ambiguous.any():
        indices[is_ambiguous] = squared_distances(points[is_ambiguous], centers).argmin(
            axis=1
        )
    return indices


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it.

    Ties are broken by lowest index.
    """
    indices = np.zeros(len(points), np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        for rows in chunk_slices(len(points), len(centers)):
            indices[rows] = _nearest_in_chunk(points[rows], centers)
        return indices, squared_norms(points - centers[indices])
