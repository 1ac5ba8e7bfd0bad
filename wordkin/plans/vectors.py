"""Individual k-means steps: vector preparation, initialization, assignment and center update."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from wordkin.jobs.kmeans import write_vectors
from wordkin.operators.clustering import lloyd, points, seeding
from wordkin.operators.clustering.centers import (
    assign,
    explode_dimensions,
    ranked_distances,
)
from wordkin.operators.clustering.points import PointSet
from wordkin.plans import inputs, sql
from wordkin.plans.inputs import FEATURE_WIDTH, PLANE_COLUMNS
from wordkin.runtime.scratch import create_scratch_folder
from wordkin.sources.tables import read_table


def vector_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write coordinate columns as vectors and quarantine invalid rows."""
    points_df = read_table(spark, data_dir, "plane_points")
    vectors_df = write_vectors(
        points_df, PLANE_COLUMNS, output or create_scratch_folder(spark, "vectors")
    )
    return vectors_df.selectExpr("point_id", "posexplode(features) AS (dim, value)")


VECTOR_TABLE_SQL = """
    SELECT point_id, unnest([0, 1]) AS dim, unnest([x, y]) AS value
    FROM plane_points WHERE isfinite(x) AND isfinite(y)
"""


def audit_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count vectors by source and validation status, and quarantine the invalid rows."""
    points_df = inputs.read_raw_feature_points(spark, data_dir)
    quarantine_path = f"{output or create_scratch_folder(spark, 'audit')}/quarantine"
    invalid_df = points.filter_invalid(points_df, FEATURE_WIDTH).withColumnRenamed(
        "vector", "features"
    )
    invalid_df.write.parquet(quarantine_path)
    return points.summarize_by_status(points_df, FEATURE_WIDTH, by="source_id")


VECTOR_AUDIT_SQL = f"""
    SELECT source_id, count(*) AS n_points, min(point_id) AS first_point_id,
           CASE WHEN features IS NULL THEN 'missing' WHEN len(features) != 12 THEN 'wrong_length'
                WHEN list_count(features) < 12 THEN 'null_coordinate'
                WHEN {sql.is_valid_vector_sql("features", 12)} THEN 'valid' ELSE 'not_finite' END AS status
    FROM feature_points GROUP BY ALL
"""


def _create_seed_table(spark: SparkSession, seeds: list[Row]) -> DataFrame:
    point_ids = np.array([row.point_id for row in seeds], dtype=np.int64)
    centers_df = seeding.as_centers(seeds).to_frame(spark, point_id=point_ids)
    return explode_dimensions(centers_df).select(
        "cluster_id", "dim", "point_id", "value"
    )


def sample_random_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight initial centers by deterministic uniform sampling."""
    return _create_seed_table(
        spark, seeding.sample_points(inputs.feature_points(spark, data_dir), k=8)
    )


KMEANS_SEED_SAMPLE_SQL = sql.explode_dimensions_sql(
    sql.first_points_sql(sql.FEATURE_POINTS, 8, sql.SEED_ORDER),
    "cluster_id",
    "point_id",
)


def sample_spread_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight well-separated initial centers with k-means|| to speed up convergence."""
    point_set = PointSet(inputs.feature_points(spark, data_dir))
    return _create_seed_table(spark, seeding.init_kmeans_parallel(point_set, k=8))


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all point-to-center squared distances, for use as features or in soft assignment."""
    points_df = inputs.feature_points(spark, data_dir)
    return ranked_distances(points_df, inputs.start_centers(spark, data_dir))


CENTER_DISTANCES_SQL = f"""
    SELECT point_id, cluster_id, {sql.EUCLIDEAN} AS sq_dist,
           row_number() OVER (PARTITION BY point_id ORDER BY sq_dist, cluster_id)::INT AS rank
    FROM {sql.FEATURE_POINTS} JOIN {sql.START_CENTERS} USING (grp)
"""


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest of the given centers."""
    assigned_df = assign(
        inputs.feature_points(spark, data_dir), inputs.start_centers(spark, data_dir)
    )
    return assigned_df.select("point_id", "cluster_id", "sq_dist")


NEAREST_CENTER_SQL = f"""
    SELECT point_id, cluster_id, sq_dist FROM {sql.labelled(sql.FEATURE_POINTS, sql.START_CENTERS)}
"""


def compute_center_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration and return each cluster's size, coordinate sums and new center."""
    points_df = inputs.feature_points(spark, data_dir)
    initial_centers = inputs.start_centers(spark, data_dir)
    update_df = lloyd.fit(points_df, initial_centers, iterations=1).to_frame(spark)
    return explode_dimensions(update_df, "mean").selectExpr(
        "cluster_id", "dim", "n_points", "coord_sums[dim] AS coord_sum", "value"
    )


CENTER_UPDATE_SQL = f"""
    {sql.lloyd_sql(1)}
    SELECT * EXCLUDE (sums), coalesce(sums[dim + 1], 0) AS coord_sum
    FROM ({sql.explode_dimensions_sql("centers_1", "cluster_id", "n_points", "sums")})
"""
