"""Initialization of k-means centers.

Sampling is a distributed top-k over a hash of the point id, so it is deterministic regardless of
partitioning or row order. Results are rows of ``(point_id, vector)`` in sampling order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wordkin.functions.vectors import uniform_hash
from wordkin.operators.clustering import kernels
from wordkin.operators.clustering.centers import Centers, assign, check_model_size
from wordkin.operators.clustering.lloyd import assign_once
from wordkin.operators.clustering.points import PointSet

DEFAULT_SEED = 42
# Collecting up to this many vectors is cheaper than running a job to check the vector size.
SIZE_CHECK_THRESHOLD = 64

OVERSAMPLING_PASSES = 3
CANDIDATES_PER_CENTER = 2
N_LOCAL_TRIALS = 8


def as_centers(seeds: list[Row]) -> Centers:
    return Centers.numbered(row.vector for row in seeds)


def check_sample_size(df: DataFrame, k: int) -> None:
    """Raise if collecting ``k`` vectors would exceed the model size limit."""
    if k > SIZE_CHECK_THRESHOLD:
        for (n_dims,) in df.select(F.size("vector")).take(1):
            check_model_size(df.sparkSession, k, n_dims)


def first_points(df: DataFrame, k: int, *order_by: Column) -> list[Row]:
    """Check the sample size, then collect the first ``k`` points by ``order_by`` and point id."""
    check_sample_size(df, k)
    return (
        df.orderBy(*order_by, "point_id")
        .limit(k)
        .select("point_id", "vector")
        .collect()
    )


def sample_points(df: DataFrame, k: int, seed: int = DEFAULT_SEED) -> list[Row]:
    """Sample ``k`` points uniformly without replacement, or all points if there are fewer."""
    return first_points(df, k, F.expr(f"md5(concat('{seed}:', point_id))"))


def sample_by_squared_distance(
    df: DataFrame, centers: Centers, k: int, seed: int
) -> list[Row]:
    """Sample up to ``k`` points, weighted by squared distance to the nearest center.

    Sorting by an exponential variate divided by the weight samples without replacement and avoids
    an extra pass to sum the weights (Efraimidis and Spirakis, 2006).
    """
    sort_key = -F.ln(uniform_hash(seed, len(centers), "point_id")) / F.col("sq_dist")
    return first_points(assign(df, centers).filter("sq_dist > 0"), k, sort_key)


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[int]:
    """Return the indices of up to ``k`` distinct candidates selected by greedy k-means++."""
    rng = np.random.default_rng(seed)
    selected: list[int] = []
    min_sq_dists = np.full(len(candidates), np.inf)
    sampling_weights = weights
    while len(selected) < k and sampling_weights.sum() > 0:
        trials = rng.choice(
            len(candidates), N_LOCAL_TRIALS, p=sampling_weights / sampling_weights.sum()
        )
        trial_sq_dists = np.minimum(
            min_sq_dists, kernels.squared_distances(candidates, candidates[trials]).T
        )
        best = (trial_sq_dists @ weights).argmin()
        selected.append(int(trials[best]))
        min_sq_dists = trial_sq_dists[best]
        sampling_weights = weights * min_sq_dists
    return selected


def init_kmeans_parallel(
    points: PointSet, k: int, seed: int = DEFAULT_SEED
) -> list[Row]:
    """Select ``k`` well-separated points with distinct vectors, or as many as exist.

    Implements k-means|| (Bahmani et al., 2012): a few passes oversample distant points, one more
    weights each candidate by its number of assigned points, and k-means++ reduces the candidates to
    ``k``. Any prefix of the result is also well separated.
    """
    candidates = sample_points(points.rows, 1, seed)
    n_passes = 0
    samples_per_pass = CANDIDATES_PER_CENTER * k
    while candidates and (n_passes < OVERSAMPLING_PASSES or len(candidates) < k):
        sampled = sample_by_squared_distance(
            points.rows, as_centers(candidates), samples_per_pass, seed
        )
        if not sampled:
            break
        candidates += {tuple(row.vector): row for row in sampled}.values()
        n_passes += 1
    assignment = assign_once(points, as_centers(candidates))
    return [
        candidates[i]
        for i in _greedy_kmeans_plus_plus(
            assignment.centers.coordinates, assignment.sizes, k, seed
        )
    ]
