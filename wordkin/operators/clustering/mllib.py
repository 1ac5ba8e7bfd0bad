"""Spark MLlib k-means models, which other Spark applications can load."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.functions.vectors import is_valid_vector, squared_distance
from wordkin.operators.clustering.centers import Centers, check_model_size, with_centers
from wordkin.operators.clustering.lloyd import Assignment, assign_once
from wordkin.operators.clustering.points import PointSet, filter_valid
from wordkin.operators.clustering.seeding import DEFAULT_SEED
from wordkin.operators.clustering.training import settle

FEATURES = "ml_features"

COORDINATES_PER_PARTITION = 4_000_000
MIN_PARTITIONS = 4


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(FEATURES, array_to_vector("vector"))


def _fit(df: DataFrame, **params: Any) -> KMeansModel:
    # The block solver fails when there are fewer than k distinct vectors.
    estimator = KMeans(featuresCol=FEATURES, solver="row", **params)
    return estimator.fit(_with_features(df).select(FEATURES))


def get_model_centers(model: KMeansModel | None) -> Centers:
    return Centers.numbered([] if model is None else model.clusterCenters())


def build_model_from_centers(spark: SparkSession, centers: Centers) -> KMeansModel:
    """Build an MLlib model with the given centers. Cluster ids may differ.

    MLlib has no constructor for this, but fitting k clusters to k points yields those points.
    """
    df = centers.to_frame(spark).selectExpr("center AS vector").coalesce(1)
    return _fit(
        df, k=max(len(centers), 2), initMode="random", maxIter=1, seed=DEFAULT_SEED
    )


def _repartition_deterministically(df: DataFrame, n_coordinates: int) -> DataFrame:
    """Partition and sort the points by content hash, as MLlib's sampling depends on data layout."""
    n_partitions = max(MIN_PARTITIONS, n_coordinates // COORDINATES_PER_PARTITION)
    points = df.select(F.xxhash64("point_id", "vector").alias("place"), "vector")
    return points.repartition(n_partitions, "place").sortWithinPartitions("place")


def _train(df: DataFrame, k: int, seed: int) -> tuple[KMeansModel | None, Assignment]:
    """Return the MLlib model (None for empty input or k = 1) and the converged assignment.

    MLlib may stop early or leave a cluster empty. The pass that computes cluster statistics detects
    both and runs additional iterations in those rare cases.
    """
    points, model = PointSet(df), None
    n_points, width = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_points:
        initial_centers = Centers.numbered([])
    elif k == 1:
        initial_centers = assign_once(points, Centers.numbered([[0.0] * width])).means
    else:
        check_model_size(df.sparkSession, k, width)
        model = _fit(
            _repartition_deterministically(df, n_points * width), k=k, seed=seed
        )
        initial_centers = get_model_centers(model)
    return model, settle(points, {k: initial_centers}, seed)[k]


def train_centers(df: DataFrame, k: int, seed: int = DEFAULT_SEED) -> Assignment:
    """Train k-means to convergence and return the centers with their cluster sizes and costs."""
    return _train(df, k, seed)[1]


def train_model(df: DataFrame, k: int, seed: int = DEFAULT_SEED) -> KMeansModel | None:
    """Train k-means to convergence and return an MLlib model, or None if ``df`` is empty."""
    model, result = _train(df, k, seed)
    is_unchanged = np.array_equal(
        result.centers.coordinates, get_model_centers(model).coordinates
    )
    return (
        model
        if is_unchanged
        else build_model_from_centers(df.sparkSession, result.centers)
    )


def predict(model: KMeansModel | None, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``sq_dist`` columns, which are null for invalid vectors."""
    null_cols = {"prediction": F.expr("int(NULL)"), "sq_dist": F.expr("double(NULL)")}
    if model is None:
        return df.withColumns(null_cols)
    centers = get_model_centers(model)
    predictions = model.transform(_with_features(filter_valid(df, centers.width)))
    joined_df = with_centers(
        predictions.withColumn("cluster_id", F.col("prediction")), centers
    )
    sq_dist = squared_distance("vector", "center").alias("sq_dist")
    scored_df = joined_df.select(*df.columns, "prediction", sq_dist)
    return scored_df.union(
        df.filter(~is_valid_vector("vector", centers.width)).withColumns(null_cols)
    )
