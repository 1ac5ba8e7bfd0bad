"""K-means variants: standardized, spherical, coreset-based and streaming with decay."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions.vectors import array_per_dimension, uniform_hash
from wordkin.operators.clustering import lloyd, seeding
from wordkin.operators.clustering.centers import Centers, assign, with_centers
from wordkin.operators.clustering.lloyd import Assignment
from wordkin.operators.clustering.points import PointSet
from wordkin.runtime.session import estimate_task_count

SAMPLED_POINTS_PER_TASK = 250_000


def standardize(df: DataFrame, centers: Centers) -> tuple[DataFrame, Centers]:
    """Scale each dimension to zero mean and unit variance, and transform the centers to match.

    Constant dimensions are set to 0.
    """
    if not centers:
        return df, centers
    stddev_sql = (
        "if(min(vector[{dim}]) < max(vector[{dim}]), stddev_pop(vector[{dim}]), 0D)"
    )
    means, stddevs = df.agg(
        array_per_dimension("coalesce(avg(vector[{dim}]), 0D)", centers.width),
        array_per_dimension(stddev_sql, centers.width),
    ).first()
    scaled_exprs = (
        (
            f"(vector[{dim}] - double('{mean!r}')) / double('{stddev!r}')"
            if stddev
            else "0D"
        )
        for dim, (mean, stddev) in enumerate(zip(means, stddevs))
    )
    divisors = np.where(np.array(stddevs) > 0, stddevs, np.inf)
    return (
        df.withColumn("vector", F.expr(f"array({', '.join(scaled_exprs)})")),
        centers.moved_to((centers.coordinates - means) / divisors),
    )


def normalize_vectors(df: DataFrame) -> DataFrame:
    """L2-normalize the vectors, dropping zero vectors."""
    norm_sql = "aggregate(vector, 0D, (length, x) -> hypot(length, x))"
    normalized_sql = f"zip_with(vector, array_repeat({norm_sql}, size(vector)), (x, length) -> x / length)"
    return df.filter("array_min(vector) < 0 OR array_max(vector) > 0").withColumn(
        "vector", F.expr(normalized_sql)
    )


def fit_spherical_kmeans(
    normalized_df: DataFrame, initial_centers: Centers, iterations: int
) -> DataFrame:
    """Fit spherical k-means and add each unit vector's ``cluster_id`` and ``cosine`` to its center.

    The nearest unit-length center also has the highest cosine similarity, so Euclidean assignment
    can be reused as long as the centers are renormalized after each update.
    """
    centers = initial_centers
    with PointSet.cached(normalized_df) as points:
        for _ in range(iterations):
            sums = lloyd.assign_once(points, centers).sums
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            new_coords = np.divide(
                sums, norms, out=centers.coordinates.copy(), where=norms > 0
            )
            centers = centers.moved_to(new_coords)
    cosine_sql = "aggregate(zip_with(vector, center, (x, y) -> x * y), 0D, (sum, term) -> sum + term)"
    return with_centers(assign(normalized_df, centers), centers).selectExpr(
        *normalized_df.columns, "cluster_id", f"{cosine_sql} AS cosine"
    )


def fit_on_sample(
    df: DataFrame,
    initial_centers: Centers,
    iterations: int,
    points_per_center: int = 1000,
    seed: int = seeding.DEFAULT_SEED,
) -> Assignment:
    """Fit on a weighted sample (a coreset), then evaluate the final centers on all points.

    This takes three passes over the table regardless of the iteration count, and caches only the
    sample. Uniform sampling would miss small clusters and outliers, which can dominate the cost.
    Instead, a point's sampling probability increases with its distance and decreases with its
    cluster size, and inverse probability weights correct the bias (Bachem, Lucic and Krause, 2017).
    """
    all_points = PointSet(df)
    baseline = lloyd.assign_once(all_points, initial_centers)
    if baseline.cost == 0:
        return baseline
    sample_size = points_per_center * len(initial_centers)
    importance = f"sq_dist / double('{baseline.cost!r}') + 1 / ({np.count_nonzero(baseline.sizes)} * n)"
    sample = (
        with_centers(assign(df, initial_centers), initial_centers, n=baseline.sizes)
        .selectExpr(
            "point_id",
            "vector",
            f"least({sample_size} * ({importance}) / 2, 1D) AS chance",
        )
        .filter(uniform_hash(seed, "point_id") < F.col("chance"))
        .repartition(
            estimate_task_count(df.sparkSession, sample_size, SAMPLED_POINTS_PER_TASK),
            "point_id",
        )
        .sortWithinPartitions("point_id")
    )
    centers = baseline.means
    if iterations > 1:
        with PointSet.cached(sample, weight="1 / chance") as points:
            centers = lloyd.fit_all(points, [centers], iterations - 1)[0].means
    return lloyd.assign_once(all_points, centers)


def update_centers_with_decay(
    assignment: Assignment, weights: np.ndarray, decay: float
) -> tuple[Centers, np.ndarray]:
    """Decay the center weights, then update the centers and weights with newly assigned points."""
    decayed = (weights * decay)[:, None]
    sizes = assignment.sizes[:, None]
    coords = assignment.centers.coordinates
    new_coords = np.divide(
        decayed * coords + assignment.sums,
        decayed + sizes,
        out=coords.copy(),
        where=sizes > 0,
    )
    return assignment.centers.moved_to(new_coords), (decayed + sizes).ravel()
