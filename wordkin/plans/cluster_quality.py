"""Quality metrics for fitted clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordkin.operators.clustering import lloyd, quality, seeding
from wordkin.operators.clustering.points import PointSet
from wordkin.plans import inputs, sql

ITERATIONS = 2


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's size, cost, radius, most central point and nearest cluster."""
    points_df = inputs.feature_points(spark, data_dir)
    initial_centers = inputs.start_centers(spark, data_dir)
    return quality.profile_clusters(
        points_df, lloyd.fit(points_df, initial_centers, ITERATIONS).means
    )


CLUSTER_PROFILE_SQL = f"""
    {sql.lloyd_sql(2)},
    neighbors AS (
        SELECT x.cluster_id, y.cluster_id AS neighbor_id,
               sqrt({sql.squared_distance_sql("x.center", "y.center")}) AS gap
        FROM centers_2 x JOIN centers_2 y ON x.cluster_id != y.cluster_id
        QUALIFY row_number() OVER (PARTITION BY x.cluster_id ORDER BY gap, neighbor_id) = 1)
    SELECT cluster_id, neighbor_id, gap, count(point_id) AS n_points,
           coalesce(sum(sq_dist), 0) AS cost, sqrt(max(sq_dist)) AS radius,
           first(point_id ORDER BY round(sqrt(sq_dist), 6), point_id) AS typical_point_id
    FROM centers_2 LEFT JOIN neighbors USING (cluster_id) LEFT JOIN labels_2 USING (cluster_id)
    GROUP BY ALL
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cluster's separation using the exact silhouette score over all its points."""
    with PointSet.cached(inputs.feature_points(spark, data_dir)) as points:
        [assignment] = lloyd.fit_all(
            points, [inputs.start_centers(spark, data_dir)], ITERATIONS
        )
        return quality.silhouette_scores(points, assignment.means)


CLUSTER_SILHOUETTE_SQL = f"""
    {sql.lloyd_sql(2)},
    to_clusters AS (
        SELECT x.point_id, x.cluster_id = y.cluster_id AS is_own,
               avg(list_distance(x.vector, y.vector) ** 2) AS mean
        FROM labels_2 x JOIN labels_2 y ON x.point_id != y.point_id
        GROUP BY x.point_id, x.cluster_id, y.cluster_id),
    sides AS (
        SELECT point_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b
        FROM to_clusters GROUP BY point_id)
    SELECT cluster_id, count(*) AS n_points,
           avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM labels_2 LEFT JOIN sides USING (point_id) GROUP BY cluster_id
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points whose distance to their center exceeds three times the cluster median."""
    points_df = inputs.feature_points(spark, data_dir)
    initial_centers = inputs.start_centers(spark, data_dir)
    return quality.find_outliers(
        points_df, lloyd.fit(points_df, initial_centers, ITERATIONS).means, factor=3
    )


CLUSTER_OUTLIERS_SQL = f"""
    {sql.lloyd_sql(2)}
    SELECT point_id, cluster_id, sqrt(sq_dist) AS distance,
           median(distance) OVER (PARTITION BY cluster_id) AS median_distance
    FROM labels_2 QUALIFY distance > 3 * median_distance
"""


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purity of ten embedding clusters against the ground-truth labels."""
    embeddings = inputs.read_embeddings(spark, data_dir)
    initial_centers = seeding.as_centers(seeding.sample_points(embeddings, k=10))
    return quality.cluster_purity(
        embeddings, lloyd.fit(embeddings, initial_centers, iterations=3).means, "label"
    )


CLUSTER_LABEL_AGREEMENT_SQL = f"""
    {sql.lloyd_sql(3, sql.EMBEDDINGS, sql.first_points_sql("points", 10, sql.SEED_ORDER))}
    SELECT cluster_id, count(*) AS n_points, count(label) AS n_labelled,
           first(label ORDER BY votes DESC, label) AS top_label,
           max(votes) / nullif(count(label), 0) AS purity
    FROM (SELECT *, count(label) OVER (PARTITION BY cluster_id, label) AS votes FROM labels_3)
    GROUP BY cluster_id
"""
