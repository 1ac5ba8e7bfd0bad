"""K-means clustering queries for dense vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordkin.jobs.kmeans import write_centers
from wordkin.operators.clustering import (
    bare,
    grouped,
    lloyd,
    mllib,
    quality,
    seeding,
    training,
    variants,
)
from wordkin.operators.clustering.centers import (
    Centers,
    assign,
    explode_dimensions,
    collect_center_sets,
    with_centers,
)
from wordkin.operators.clustering.lloyd import Assignment
from wordkin.plans import inputs, sql
from wordkin.plans.inputs import FEATURE_WIDTH, PLANE_COLUMNS
from wordkin.runtime.scratch import create_scratch_folder
from wordkin.sources.tables import create_local_dataframe, read_table


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers after ten k-means iterations from the given initial centers."""
    points_df = inputs.feature_points(spark, data_dir)
    initial_centers = inputs.start_centers(spark, data_dir)
    clusters_df = lloyd.fit(points_df, initial_centers, iterations=10).to_frame(spark)
    return explode_dimensions(
        clusters_df.select("cluster_id", "mean", "n_points"), "mean"
    )


KMEANS_FIT_SQL = sql.lloyd_sql(10) + sql.explode_dimensions_sql(
    "centers_10", "cluster_id", "n_points"
)


def kmeans_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's cluster before and after the last center update of a two-iteration fit."""
    points_df = inputs.feature_points(spark, data_dir)
    assignment = lloyd.fit(
        points_df, inputs.start_centers(spark, data_dir), iterations=2
    )
    previous_df = assign(points_df, assignment.centers).withColumnRenamed(
        "cluster_id", "previous_cluster_id"
    )
    labelled_df = assign(previous_df.drop("sq_dist"), assignment.means)
    return labelled_df.select(
        "point_id", "cluster_id", "sq_dist", "previous_cluster_id"
    )


KMEANS_LABELS_SQL = f"""
    {sql.lloyd_sql(2)}
    SELECT point_id, l.cluster_id, l.sq_dist, labels_1.cluster_id AS previous_cluster_id
    FROM labels_2 l JOIN labels_1 USING (point_id)
"""


def _seed_ids(seeds: list[Row]) -> Column:
    return F.lit(",".join(str(row.point_id) for row in seeds))


def _save_centers_and_label_points(
    rows: DataFrame, centers: Centers, label: str, output: str | None
) -> DataFrame:
    """Save all centers, including those of empty clusters, and return the labelled points."""
    spark = rows.sparkSession
    write_centers(
        centers.to_frame(spark), output or create_scratch_folder(spark, "kmeans")
    )
    return with_centers(assign(rows, centers), centers).selectExpr(
        "point_id",
        *PLANE_COLUMNS,
        label,
        "center[0] AS center_x",
        "center[1] AS center_y",
    )


def kmeans_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 2,
    iterations: int = 2,
) -> DataFrame:
    """Cluster 2D points with random initialization and return each point's cluster and center."""
    points_df = inputs.plane_points(spark, data_dir)
    seeds, centers = training.fit_from_sample(points_df, k, iterations)
    labelled_df = _save_centers_and_label_points(
        points_df, centers, "cluster_id", output
    )
    return labelled_df.withColumn("seed_ids", _seed_ids(seeds))


_PLANE_POINTS = """(
    SELECT 0 AS grp, *, [x, y] AS vector FROM plane_points WHERE isfinite(x) AND isfinite(y)
)"""
KMEANS_RUN_SQL = f"""
    {sql.lloyd_sql(2, _PLANE_POINTS, sql.first_points_sql("points", 2, sql.SEED_ORDER))}
    SELECT point_id, x, y, cluster_id, center[1] AS center_x, center[2] AS center_y,
           (SELECT string_agg(point_id, ',' ORDER BY cluster_id) FROM centers_0) AS seed_ids
    FROM labels_2
"""


def kmeans_bare_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 2,
    iterations: int = 2,
) -> DataFrame:
    """Cluster vectors without ids using random initialization and return each with its cluster.

    ``seed_of`` marks the single row used to initialize each cluster. All final centers are saved.
    """
    vectors_df = inputs.feature_points(spark, data_dir).select("vector")
    initialization = bare.draw(vectors_df, k)
    centers = lloyd.fit(vectors_df, initialization.centers, iterations).means
    write_centers(
        centers.to_frame(spark), output or create_scratch_folder(spark, "kmeans")
    )
    coordinates = (f"vector[{dim}] AS x{dim}" for dim in range(FEATURE_WIDTH))
    return assign(initialization.rows, centers).selectExpr(
        "cluster_id", *coordinates, "sq_dist", "seed_of"
    )


def kmeans_model_run(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 2
) -> DataFrame:
    """Cluster 2D points with an MLlib model and return each point's cluster and center."""
    points_df = inputs.plane_points(spark, data_dir)
    centers = mllib.train_centers(points_df, k).centers
    return _save_centers_and_label_points(
        points_df, centers, "int(cluster_id) AS prediction", output
    )


def kmeans_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate assignments from a short Lloyd fit and an MLlib model to check agreement."""
    points_df = inputs.plane_points(spark, data_dir)
    seeds, lloyd_centers = training.fit_from_sample(points_df, k=2, iterations=2)
    mllib_centers = mllib.train_centers(points_df, k=2).centers
    # If all points are identical, duplicate the model's single center. With only one point,
    # there is nothing to compare.
    padded_centers = Centers.numbered(
        mllib_centers.coordinates[[0, -1]] if len(lloyd_centers) == 2 else []
    )
    crosstab_df = quality.cross_tabulate(
        points_df, lloyd_centers, padded_centers
    ).selectExpr(
        "cluster_id",
        "int(other_id) AS prediction",
        "n_points",
        "center[0] AS center_x",
        "center[1] AS center_y",
        "other_center[0] AS model_x",
        "other_center[1] AS model_y",
    )
    return crosstab_df.withColumn("seed_ids", _seed_ids(seeds))


def _centers_with_metrics(spark: SparkSession, assignment: Assignment) -> DataFrame:
    return explode_dimensions(assignment.to_frame(spark).drop("mean", "coord_sums"))


def kmeans_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an eight-cluster MLlib model with automatic initialization and return its centers."""
    points_df = inputs.feature_points(spark, data_dir)
    return _centers_with_metrics(spark, mllib.train_centers(points_df, k=8))


def kmeans_model_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload an MLlib model, then predict the cluster of every embedding."""
    model = mllib.train_model(inputs.read_embeddings(spark, data_dir), k=10)
    if model is not None:
        path = f"{output or create_scratch_folder(spark, 'kmeans')}/model"
        model.save(path)
        model = KMeansModel.load(path)
    predictions = mllib.predict(model, inputs.read_raw_embeddings(spark, data_dir))
    return predictions.selectExpr("point_id AS vec_id", "prediction", "sq_dist")


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models with 2, 4, 8 and 16 clusters and report their costs to help select k."""
    fits = training.fit_each_k(inputs.feature_points(spark, data_dir), ks=(2, 4, 8, 16))
    return explode_dimensions(
        training.models_table(spark, fits, "k").withColumn("k", F.expr("int(k)"))
    )


def approx_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten full k-means iterations using only three passes over the data."""
    points_df = inputs.feature_points(spark, data_dir)
    initial_centers = inputs.start_centers(spark, data_dir)
    return _centers_with_metrics(
        spark, variants.fit_on_sample(points_df, initial_centers, iterations=10)
    )


def kmeans_until_converged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report cost and center shift per iteration until convergence, and save the final centers."""
    points_df = inputs.feature_points(spark, data_dir)
    initial_centers = inputs.start_centers(spark, data_dir)
    history = lloyd.fit_until_converged(
        points_df, initial_centers, max_shift=1e-4, max_iterations=20
    )
    final_centers = history[-1].means if history else initial_centers
    write_centers(
        final_centers.to_frame(spark), output or create_scratch_folder(spark, "kmeans")
    )
    metrics = [
        (iteration, step.cost, int(step.n_changed.sum()), step.max_shift)
        for iteration, step in enumerate(history, 1)
    ]
    schema = "round_no int, cost double, n_changed bigint, max_shift double"
    return create_local_dataframe(spark, metrics, schema)


_TRACE = " UNION ALL ".join(f"""SELECT {i + 1} AS round_no, sum(l.sq_dist) AS cost,
               count(*) FILTER ({i} = 0 OR l.cluster_id != earlier.cluster_id) AS n_changed,
               (SELECT max(sqrt({sql.squared_distance_sql("x.center", "y.center")}))
                FROM centers_{i} x JOIN centers_{i + 1} y USING (cluster_id)) AS max_shift
        FROM labels_{i} l JOIN labels_{max(i - 1, 0)} earlier USING (point_id)
        HAVING count(*) > 0""" for i in range(20))
KMEANS_UNTIL_CONVERGED_SQL = f"""
    {sql.lloyd_sql(20)}
    SELECT * FROM ({_TRACE})
    QUALIFY round_no <= coalesce(min(round_no) FILTER (max_shift <= 0.0001) OVER (), 20)
"""


def kmeans_best_of_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare fits from multiple initializations and save the best centers for each k."""
    trial_centers_df = read_table(spark, data_dir, "trial_centers").toDF(
        "cluster_id", "trial_id", "center"
    )
    initial_center_sets = collect_center_sets(
        trial_centers_df, FEATURE_WIDTH, by="trial_id"
    )
    trials = training.run_trials(
        inputs.feature_points(spark, data_dir), initial_center_sets, iterations=5
    )
    best_centers_df = trials.filter("is_best").selectExpr(
        "trial_id", "cluster_id AS center_id", "center"
    )
    write_centers(best_centers_df, output or create_scratch_folder(spark, "trials"))
    return (
        trials.groupBy("trial_id", F.col("total_cost").alias("cost"), "is_best")
        .agg(
            F.expr("int(count(*)) AS k"),
            F.expr("int(count_if(n_points = 0)) AS n_empty"),
        )
        .select("trial_id", "k", "cost", "n_empty", "is_best")
    )


_TRIAL_CENTERS = f"""(
    SELECT trial_id AS grp, center_id AS cluster_id, center
    FROM trial_centers WHERE {sql.is_valid_vector_sql("center", 12)}
)"""
_TRIAL_POINTS = f"""(
    SELECT unnest((SELECT list(DISTINCT grp) FROM {_TRIAL_CENTERS})) AS grp, point_id, vector
    FROM {sql.FEATURE_POINTS}
)"""
KMEANS_BEST_OF_TRIALS_SQL = f"""
    {sql.lloyd_sql(5, _TRIAL_POINTS, _TRIAL_CENTERS)},
    trials AS (
        SELECT grp AS trial_id, count(DISTINCT cluster_id)::INT AS k,
               coalesce(sum(sq_dist), 0) AS cost,
               count(*) FILTER (point_id IS NULL)::INT AS n_empty,
               cost <= min(cost) OVER (PARTITION BY k) * (1 + 1e-9) AS is_tied
        FROM centers_5 LEFT JOIN labels_5 USING (grp, cluster_id) GROUP BY grp)
    SELECT trial_id, k, cost, n_empty,
           trial_id = min(trial_id) FILTER (is_tied) OVER (PARTITION BY k) AS is_best
    FROM trials
"""


def kmeans_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two centers per source in a single run, regardless of source size."""
    points_df = inputs.feature_points(spark, data_dir)
    centers = grouped.fit_per_group(
        points_df, "source_id", k=2, iterations=2, width=FEATURE_WIDTH
    )
    return explode_dimensions(centers)


_SOURCE_POINTS = f"""(
    SELECT source_id AS grp, point_id, vector FROM {sql.FEATURE_POINTS} WHERE source_id IS NOT NULL
)"""
KMEANS_PER_SOURCE_SQL = f"""
    {sql.lloyd_sql(2, _SOURCE_POINTS, sql.first_points_sql("points", 2, "point_id"))}
    {sql.explode_dimensions_sql("centers_2", "grp AS source_id", "cluster_id", "n_points")}
"""


def kmeans_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points after standardizing the features so that no feature's scale dominates."""
    scaled_df, initial_centers = variants.standardize(
        inputs.feature_points(spark, data_dir), inputs.start_centers(spark, data_dir)
    )
    centers = lloyd.fit(scaled_df, initial_centers, iterations=5).means
    return assign(scaled_df, centers).select("point_id", "cluster_id", "sq_dist")


_SCALES = f"""(
    SELECT 0 AS grp, list(mean ORDER BY dim) AS means, list(spread ORDER BY dim) AS spreads
    FROM (SELECT dim, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) END AS spread
          FROM (SELECT generate_subscripts(vector, 1) AS dim, unnest(vector) AS x
                FROM {sql.FEATURE_POINTS}) GROUP BY dim)
)"""


def _scaled_sql(table: str, key: str, vector: str) -> str:
    scaled = f"[coalesce((z[1] - z[2]) / z[3], 0) FOR z IN list_zip({vector}, means, spreads)]"
    return f"(SELECT grp, {key}, {scaled} AS {vector} FROM {table} JOIN {_SCALES} USING (grp))"


_SCALED_POINTS = _scaled_sql(sql.FEATURE_POINTS, "point_id", "vector")
KMEANS_STANDARDIZED_SQL = f"""
    {sql.lloyd_sql(5, _SCALED_POINTS, _scaled_sql(sql.START_CENTERS, "cluster_id", "center"))}
    SELECT point_id, cluster_id, sq_dist FROM labels_5
"""


def kmeans_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into ten clusters by cosine similarity, ignoring vector magnitude."""
    normalized_df = variants.normalize_vectors(inputs.read_embeddings(spark, data_dir))
    initial_centers = seeding.as_centers(seeding.first_points(normalized_df, k=10))
    labelled_df = variants.fit_spherical_kmeans(
        normalized_df, initial_centers, iterations=3
    )
    return labelled_df.selectExpr("point_id AS vec_id", "cluster_id", "cosine")


_DIRECTIONS = f"""(
    SELECT grp, point_id, [x / length FOR x IN vector] AS vector
    FROM (SELECT *, sqrt(list_sum([x * x FOR x IN vector])) AS length FROM {sql.EMBEDDINGS})
    WHERE length > 0
)"""
_OPPOSITE_COSINE = "-list_cosine_similarity(vector, center)"
KMEANS_COSINE_SQL = f"""
    {sql.lloyd_sql(3, _DIRECTIONS, sql.first_points_sql("points", 10, "point_id"), _OPPOSITE_COSINE)}
    SELECT point_id AS vec_id, cluster_id, -sq_dist AS cosine FROM labels_3
"""
