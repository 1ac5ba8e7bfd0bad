"""Fit a separate small k-means model for each group of points.

The total model size grows with the data, so the models are kept in a DataFrame and joined to the
points. No group is collected into a single task: large groups stay distributed across partitions,
and only their partial sums are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.vectors import array_per_dimension
from wordkin.operators.arrays import to_matrix
from wordkin.operators.clustering.kernels import squared_norms
from wordkin.operators.clustering.lloyd import check_iterations
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import top_k_per_group


def _build_model_lookup(centers: DataFrame, by: str) -> Lookup:
    """Build a lookup with one row per group; ``model`` concatenates its centers by cluster id."""
    sort_expr = "sort_array(collect_list(struct(cluster_id, center)))"
    models = centers.groupBy(by, "group_size").agg(
        F.expr(f"flatten({sort_expr}.center) AS model")
    )
    return Lookup.of(models, load="group_size")


def _nearest_in_model(k: int, width: int) -> Column:
    """Return the index of the center in each row's ``model`` that is nearest to its ``vector``."""

    @F.arrow_udf("bigint")
    def find_nearest(vectors: pa.Array, models: pa.Array) -> pa.Array:
        n_centers = models.value_lengths().to_numpy() // width
        points = np.repeat(to_matrix(vectors), n_centers, axis=0)
        centers = models.flatten().to_numpy().reshape(-1, width)
        distances = np.full((len(vectors), k), np.inf)
        distances[np.arange(k) < n_centers[:, None]] = squared_norms(points - centers)
        return pa.array(distances.argmin(axis=1))

    return find_nearest("vector", "model")


def _update_centers(
    points: DataFrame, models: Lookup, by: str, k: int, width: int
) -> DataFrame:
    """Run one k-means iteration for all groups. Empty clusters keep their previous center."""
    means = (
        models.join(points, by)
        .withColumn("cluster_id", _nearest_in_model(k, width))
        .groupBy(by, "cluster_id")
        .agg(
            F.expr("count(*) AS n"),
            array_per_dimension("avg(vector[{dim}])", width).alias("mean"),
        )
    )
    cluster_ids = F.explode(F.expr(f"sequence(0, size(model) DIV {width} - 1)"))
    return (
        models.table.withColumn("cluster_id", cluster_ids)
        .join(means, [by, "cluster_id"], "left")
        .selectExpr(
            by,
            "group_size",
            "cluster_id",
            f"coalesce(mean, slice(model, int(cluster_id) * {width} + 1, {width})) AS center",
            "coalesce(n, 0) AS n_points",
        )
    )


def fit_per_group(
    df: DataFrame, by: str, k: int, iterations: int, width: int
) -> DataFrame:
    """Fit k-means per group and return ``(by, cluster_id, center, n_points)``.

    Each group is initialized with its first ``k`` points by ``point_id``. A group with fewer than
    ``k`` points gets one cluster per point. Rows with a null group key are dropped.
    """
    check_iterations(iterations)
    points = df.filter(f"{by} IS NOT NULL").select(by, "point_id", "vector")
    group_sizes = points.groupBy(by).agg(F.expr("count(*) AS group_size"))
    centers = (
        top_k_per_group(points, [by], ["point_id"], k)
        .join(group_sizes, by)
        .selectExpr(by, "group_size", "rank - 1 AS cluster_id", "vector AS center")
    )
    for _ in range(iterations):
        centers = _update_centers(
            points, _build_model_lookup(centers, by), by, k, width
        )
    return centers.drop("group_size")
