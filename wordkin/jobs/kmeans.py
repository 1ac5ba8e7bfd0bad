"""Clustering jobs that write feature vectors, training checkpoints and results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.operators.clustering import bare, lloyd, mllib, points, seeding, training
from wordkin.operators.clustering.centers import Centers, assign, collect_centers
from wordkin.operators.clustering.points import PointSet
from wordkin.sources.versioned import VersionedStore, TableWrite

HISTORY_TABLE = "history"


def write_vectors(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Write numeric columns as a ``vectors`` table of ``(point_id, features)`` and return it.

    Invalid rows are written to the ``quarantine`` table with their ``status``.
    """
    assembled_df = points.with_vector(df, columns)
    valid_df = points.filter_valid(assembled_df, len(columns)).selectExpr(
        "point_id", "vector AS features"
    )
    valid_df.write.parquet(f"{output}/vectors")
    points.filter_invalid(assembled_df, len(columns)).drop("vector").write.parquet(
        f"{output}/quarantine"
    )
    return df.sparkSession.read.schema(valid_df.schema).parquet(f"{output}/vectors")


def write_centers(centers_df: DataFrame, output: str) -> None:
    """Write the small ``centers`` table as a single Parquet file."""
    centers_df.coalesce(1).write.parquet(f"{output}/centers")


def cluster_table(
    spark: SparkSession,
    source: str,
    output: str,
    k: int,
    dimensions: int,
    iterations: int | None = None,
    seed: int = seeding.DEFAULT_SEED,
) -> Centers:
    """Cluster a Parquet table on its ``features`` column and write ``centers`` and ``labels``.

    If ``iterations`` is set, run exactly that many from randomly sampled centers; otherwise train
    with MLlib. Rows with invalid vectors go to ``quarantine``. Both ``labels`` and ``quarantine``
    keep all input columns. Without the optional ``point_id``, sampling depends only on the vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    source_df = points.with_vector(spark.read.parquet(source), "features")
    valid_df = points.filter_valid(source_df, dimensions)
    has_ids = "point_id" in valid_df.columns
    if iterations is None:
        keyed_df = (
            valid_df
            if has_ids
            else valid_df.select(F.xxhash64("vector").alias("point_id"), "vector")
        )
        centers = mllib.train_centers(keyed_df, k, seed).centers
    elif has_ids:
        _, centers = training.fit_from_sample(valid_df, k, iterations, seed)
    else:
        initial_centers = bare.draw(valid_df.select("vector"), k, seed).centers
        centers = lloyd.fit(valid_df, initial_centers, iterations).means
    if not centers:
        raise ValueError(f"{source} has no vector of {dimensions} finite coordinates")
    write_centers(centers.to_frame(spark), output)
    points.filter_invalid(source_df, dimensions).drop("vector").write.parquet(
        f"{output}/quarantine"
    )
    assign(valid_df, centers).drop("vector").write.parquet(f"{output}/labels")
    return centers


def fit_with_checkpoints(
    df: DataFrame, initial_centers: Centers, iterations: int, root: str
) -> DataFrame:
    """Fit k-means, checkpointing each iteration and resuming from any checkpoints in ``root``.

    Return the saved history: 1-based ``round_no``, ``cluster_id``, the ``center`` after that
    iteration and its ``n_points``. Each iteration is committed atomically as one store version,
    so partial writes are never visible.
    """
    spark = df.sparkSession
    snapshot = VersionedStore(spark, root).latest()
    initial_state = [initial_centers.ids.tolist(), initial_centers.coordinates.tolist()]
    if snapshot.notes.get("start", initial_state) != initial_state:
        raise ValueError(f"{root} holds a fit from other start centers")

    centers = initial_centers
    if snapshot.version and initial_centers:
        latest_df = snapshot.read(HISTORY_TABLE, snapshot.folders(HISTORY_TABLE)[-1:])
        centers = collect_centers(latest_df, initial_centers.width)
    with PointSet.cached(df) as cached_points:
        while snapshot.version < iterations:
            assignment = lloyd.assign_once(cached_points, centers)
            iteration_df = assignment.to_frame(spark).select(
                F.lit(snapshot.version + 1).alias("round_no"),
                "cluster_id",
                F.col("mean").alias("center"),
                "n_points",
            )
            snapshot = snapshot.commit(
                TableWrite(HISTORY_TABLE, iteration_df.coalesce(1)), start=initial_state
            )
            centers = assignment.means
    return snapshot.read(HISTORY_TABLE)
