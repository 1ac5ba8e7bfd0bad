"""Cluster profiling and quality metrics for a given set of centers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.functions.evaluation import fast_round
from wordkin.operators.clustering import kernels
from wordkin.operators.clustering.centers import Centers, assign, check_model_size
from wordkin.operators.clustering.lloyd import assign_once
from wordkin.operators.clustering.points import PointSet
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import exact_medians
from wordkin.runtime.scratch import checkpoint


def _nearest_other_centers(spark: SparkSession, centers: Centers) -> DataFrame:
    """Return each center's nearest neighbor and its distance, or nulls for a single center."""
    ids = centers.ids
    centers_bc = centers.broadcast(spark)

    def find_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in kernels.chunk_slices(len(batch), len(ids))
        )
        for indices in (chunk["id"].to_numpy() for chunk in chunks):
            distances = kernels.squared_distances(
                centers_bc.value[indices], centers_bc.value
            )
            distances[np.arange(len(indices)), indices] = np.inf
            nearest = ids[distances.argmin(axis=1)], np.sqrt(distances.min(axis=1))
            masked = (
                pa.array(col, mask=np.full(len(indices), len(ids) == 1))
                for col in nearest
            )
            yield pa.record_batch(
                [ids[indices], *masked], ["cluster_id", "neighbor_id", "gap"]
            )

    schema = "cluster_id bigint, neighbor_id bigint, gap double"
    return spark.range(len(centers)).mapInArrow(find_neighbors, schema)


def profile_clusters(df: DataFrame, centers: Centers) -> DataFrame:
    """Return each cluster's size, cost, radius, representative point and nearest other cluster.

    The representative point is the one nearest to the center. Distances are rounded when selecting
    it, so that near ties are broken by lowest id.
    """
    assigned_df = assign(df, centers).withColumn(
        "distance", fast_round(F.sqrt("sq_dist"), 6)
    )
    cluster_stats = assigned_df.groupBy("cluster_id").agg(
        F.expr("count(*) AS n_points"),
        F.expr("sum(sq_dist) AS cost"),
        F.expr("sqrt(max(sq_dist)) AS radius"),
        F.expr("min(struct(distance, point_id)).point_id AS typical_point_id"),
    )
    return (
        _nearest_other_centers(df.sparkSession, centers)
        .join(cluster_stats, "cluster_id", "left")
        .fillna({"n_points": 0, "cost": 0.0})
        .select(*cluster_stats.columns, "neighbor_id", "gap")
    )


def silhouette_scores(points: PointSet, centers: Centers) -> DataFrame:
    """Return the size and mean silhouette score of each non-empty cluster, using squared distance.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so two passes give the exact value without pairwise point distances.
    """
    stats = assign_once(points, centers)
    spark = points.rows.sparkSession
    sizes = stats.sizes
    centers_bc = centers.broadcast(spark)
    means_bc = stats.means.broadcast(spark)
    variances = np.maximum(
        stats.costs / np.maximum(sizes, 1) - stats.squared_shifts, 0.0
    )
    variances[sizes == 0] = np.inf

    def sum_chunk_scores(coordinates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        labels = kernels.find_nearest_centers(coordinates, centers_bc.value)[0]
        mean_dists = kernels.squared_distances(coordinates, means_bc.value) + variances
        assigned_idx = (np.arange(len(labels)), labels)
        intra_dist = (
            mean_dists[assigned_idx] * sizes[labels] / np.maximum(sizes[labels] - 1, 1)
        )
        mean_dists[assigned_idx] = np.inf
        inter_dist = mean_dists.min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[labels] > 1) & np.isfinite(inter_dist) & (max_dist > 0)
        score = np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(labels)),
            where=is_defined,
        )
        return np.bincount(labels, score * weights, minlength=len(sizes))

    def sum_block_scores(coordinates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        chunks = kernels.chunk_slices(len(weights), len(sizes))
        return sum(
            sum_chunk_scores(coordinates[rows], weights[rows]) for rows in chunks
        )

    mean_scores = points.sum(sum_block_scores, len(centers)) / np.maximum(sizes, 1)
    clusters = centers.to_frame(
        spark, n_points=sizes.astype(np.int64), silhouette=mean_scores
    )
    return clusters.filter("n_points > 0").drop("center")


def find_outliers(df: DataFrame, centers: Centers, factor: float) -> DataFrame:
    """Return points whose center distance exceeds ``factor`` times their cluster's exact median."""
    distances = checkpoint(
        assign(df, centers).selectExpr(
            "point_id", "cluster_id", "sqrt(sq_dist) AS distance"
        )
    )
    medians = Lookup.of(
        exact_medians(distances, "cluster_id", "distance"), load="n_total"
    )
    return (
        medians.join(distances, "cluster_id")
        .filter(F.col("distance") > factor * F.col("median"))
        .selectExpr("point_id", "cluster_id", "distance", "median AS median_distance")
    )


def cluster_purity(df: DataFrame, centers: Centers, label_col: str) -> DataFrame:
    """Return each cluster's most frequent label and the fraction of its labelled points with it."""
    label_filter = f"FILTER (WHERE {label_col} IS NOT NULL)"
    return (
        assign(df, centers)
        .groupBy("cluster_id", label_col)
        .agg(F.expr("count(*) AS n"))
        .groupBy("cluster_id")
        .agg(
            F.expr("sum(n) AS n_points"),
            F.expr(f"coalesce(sum(n) {label_filter}, 0) AS n_labelled"),
            F.expr(
                f"min_by({label_col}, struct(-n, {label_col})) {label_filter} AS top_label"
            ),
            F.expr(f"max(n) {label_filter} / sum(n) {label_filter} AS purity"),
        )
    )


def cross_tabulate(
    df: DataFrame, centers: Centers, other_centers: Centers
) -> DataFrame:
    """Build a contingency table of two models' cluster assignments, including zero counts.

    The columns are ``cluster_id``, ``center``, ``other_id``, ``other_center`` and ``n_points``.
    """
    shape = len(centers), len(other_centers)
    check_model_size(df.sparkSession, shape[0] * shape[1], centers.width)
    models_bc = [model.broadcast(df.sparkSession) for model in (centers, other_centers)]

    def count_cluster_pairs(coordinates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        labels = [
            kernels.find_nearest_centers(coordinates, model.value)[0]
            for model in models_bc
        ]
        return np.bincount(
            np.ravel_multi_index(labels, shape), weights, shape[0] * shape[1]
        )

    counts = PointSet(df).sum(count_cluster_pairs, shape[0] * shape[1]).astype(np.int64)
    indices, other_indices = (grid.ravel() for grid in np.indices(shape))
    return Centers(centers.ids[indices], centers.coordinates[indices]).to_frame(
        df.sparkSession,
        other_id=other_centers.ids[other_indices],
        other_center=other_centers.coordinates[other_indices],
        n_points=counts,
    )
