"""Tests for k-means on dense vectors: exact cases, brute-force references and convergence."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.building import (
    pairwise_squared_distances,
    read_matrix,
    reference_kmeans_cost,
    reference_lloyd,
    make_points_df,
)
from tests.comparing import assert_same_rows, physical_plan, rows
from tests.odd_tables import write_tables
from wordkin.operators.clustering import (
    kernels,
    lloyd,
    mllib,
    quality,
    seeding,
    training,
    variants,
)
from wordkin.operators.clustering.centers import Centers, assign, ranked_distances
from wordkin.operators.clustering.points import PointSet
from wordkin.operators.lookup import BROADCAST_SETTING
from wordkin.plans import clustering, sql, vectors

CONVERGENCE_TOLERANCE = 0.02


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def features(data_dir: str) -> np.ndarray:
    return read_matrix(sql.FEATURE_POINTS, "vector", "point_id", data_dir)


def read_plane_points(data_dir: str) -> np.ndarray:
    table = "plane_points WHERE isfinite(x) AND isfinite(y)"
    return read_matrix(table, "[x, y]", "point_id", data_dir)


def to_center_matrix(centers_pdf: pd.DataFrame) -> np.ndarray:
    return centers_pdf.pivot(
        index="cluster_id", columns="dim", values="value"
    ).to_numpy()


def assert_converged(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Assert no cluster is empty and another iteration barely lowers the cost; return labels."""
    labels = pairwise_squared_distances(points, centers).argmin(axis=1)
    assert len(set(labels)) == len(centers)
    updated_cost = ((points - reference_lloyd(points, centers, 1)[labels]) ** 2).sum()
    assert updated_cost >= (1 - CONVERGENCE_TOLERANCE) * reference_kmeans_cost(
        points, centers
    )
    return labels


def grid_points_strategy(n: int):
    return arrays(float, (n, 3), elements=st.integers(-3, 3).map(float))


@settings(deadline=None, database=None)
@given(
    grid_points_strategy(30),
    grid_points_strategy(6),
    st.sampled_from([0.0, 1e9]),
    st.sampled_from([1.0, 2.0**-20, 1e160]),
)
def test_find_nearest_centers_is_exact_for_ties_and_large_offsets(
    points, centers, offset, scale
):
    points = points * scale + offset
    centers = centers * scale + offset
    with np.errstate(over="ignore"):
        expected = pairwise_squared_distances(points, centers)
    indices, distances = kernels.find_nearest_centers(points, centers)
    assert indices.tolist() == expected.argmin(axis=1).tolist()
    assert distances.tolist() == expected.min(axis=1).tolist()


def test_assign_breaks_ties_by_lowest_id_without_shuffle(spark):
    labelled_df = assign(
        make_points_df(spark, [[1]]), Centers.of([(8, [0]), (-2, [2])])
    )
    assert rows(labelled_df) == [(0, [1.0], -2, 1.0)]
    assert "Exchange" not in physical_plan(labelled_df)


def test_empty_cluster_keeps_its_center(spark):
    result = lloyd.fit(
        make_points_df(spark, [[1], [3]]), Centers.numbered([[0], [100]]), iterations=1
    )
    assert (result.means.coordinates.tolist(), result.sizes.tolist()) == (
        [[2], [100]],
        [2, 0],
    )


@pytest.mark.parametrize(
    ("iterations", "before", "after"),
    [
        (1, [0, 1, 1, 1], [0, 0, 1, 1]),
        (2, [0, 0, 1, 1], [0, 0, 0, 1]),
        (9, [0, 0, 0, 1], [0, 0, 0, 1]),
    ],
)
def test_labels_before_and_after_final_center_update(spark, iterations, before, after):
    points_df = make_points_df(spark, [[0], [2], [3], [10]])
    result = lloyd.fit(points_df, Centers.numbered([[0], [2]]), iterations)
    for centers, labels in ((result.centers, before), (result.means, after)):
        assert [row[2] for row in rows(assign(points_df, centers))] == labels


def test_multi_pass_fit_caches_and_unpersists_points(spark, monkeypatch):
    cache_manager = spark._jsparkSession.sharedState().cacheManager()
    assign_all = lloyd.assign_all
    cache_empty_states = []

    def spy_assign_all(*args):
        cache_empty_states.append(cache_manager.isEmpty())
        return assign_all(*args)

    monkeypatch.setattr(lloyd, "assign_all", spy_assign_all)
    lloyd.fit(
        make_points_df(spark, [[1], [3]]),
        Centers.numbered([[0]]),
        lloyd.MIN_PASSES_TO_CACHE,
    )
    assert [*cache_empty_states, cache_manager.isEmpty()] == [False, False, True]


def test_fit_rejects_zero_iterations(spark):
    with pytest.raises(ValueError, match="at least one iteration"):
        lloyd.fit(make_points_df(spark, [[1]]), Centers.numbered([[0]]), iterations=0)


@pytest.mark.parametrize(
    "query", [vectors.nearest_center, vectors.center_distances, clustering.kmeans_fit]
)
def test_queries_enforce_broadcast_limit_on_centers(spark, small_dir, query):
    session, n_bytes = spark.newSession(), 10 * 13 * 8
    session.conf.set(BROADCAST_SETTING, n_bytes)
    assert query(session, small_dir).count() > 0
    session.conf.set(BROADCAST_SETTING, n_bytes - 1)
    with pytest.raises(ValueError, match=f"exceed {BROADCAST_SETTING}"):
        query(session, small_dir)


def test_rejects_too_many_seeds_before_collect(cramped_spark):
    with pytest.raises(ValueError, match="exceed"):
        seeding.sample_points(make_points_df(cramped_spark, [[1, 2]]), k=1000)


def test_chunked_distances_match_unchunked(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points_df = make_points_df(spark, rng.random((90, 2)))
    centers = Centers.numbered(rng.random((9, 2)))

    def build_reports():
        silhouettes_df = quality.silhouette_scores(PointSet(points_df), centers)
        return (
            ranked_distances(points_df, centers),
            quality.profile_clusters(points_df, centers),
            silhouettes_df,
        )

    unchunked_reports = build_reports()
    squared_distances = kernels.squared_distances

    def size_checked_distances(left, right):
        assert len(left) * len(right) <= 20
        return squared_distances(left, right)

    monkeypatch.setattr(kernels, "MAX_SCORES_AT_ONCE", 20)
    monkeypatch.setattr(kernels, "squared_distances", size_checked_distances)
    for chunked_df, expected_df in zip(build_reports(), unchunked_reports):
        assert_same_rows(chunked_df, expected_df)


def test_trained_model_is_independent_of_partitioning(spark):
    points_df = make_points_df(spark, np.random.default_rng(0).random((500, 3)))
    first, second = (
        mllib.train_centers(points_df.repartition(n), k=8).centers for n in (1, 5)
    )
    np.testing.assert_allclose(first.coordinates, second.coordinates)


def test_single_cluster_has_no_neighbor_and_zero_silhouette(spark):
    points_df = make_points_df(spark, [[1], [3]])
    center = Centers.numbered([[2]])
    assert rows(quality.profile_clusters(points_df, center)) == [
        (0, 2, 2.0, 1.0, 0, None, None)
    ]
    assert rows(quality.silhouette_scores(PointSet(points_df), center)) == [(0, 2, 0.0)]


def test_seed_sampling_is_independent_of_partitioning(spark):
    points_df = make_points_df(spark, np.random.default_rng(0).normal(size=(200, 2)))
    repartitioned_df = points_df.repartition(7)
    assert seeding.sample_points(points_df, 5) == seeding.sample_points(
        repartitioned_df, 5
    )
    assert seeding.sample_points(points_df, 5) != seeding.sample_points(
        points_df, 5, seed=1
    )
    first, second = (
        seeding.init_kmeans_parallel(PointSet(df), 5)
        for df in (points_df, repartitioned_df)
    )
    assert first == second


def test_kmeans_parallel_seeds_cover_small_distant_clusters(spark):
    sizes = [3000, 5, 5, 5, 5, 5]
    means = np.repeat(1000.0 * np.arange(len(sizes)), sizes)[:, None]
    points_df = make_points_df(
        spark, means + np.random.default_rng(0).normal(size=(sum(sizes), 2))
    )
    seeds = seeding.init_kmeans_parallel(PointSet(points_df), k=len(sizes))
    assert sorted(round(row.vector[0] / 1000) for row in seeds) == list(
        range(len(sizes))
    )


def test_spread_seeds_are_input_points_with_lower_cost_than_uniform_seeds(
    spark, data_dir
):
    points = features(data_dir)
    spread_seeds = to_center_matrix(
        vectors.sample_spread_seeds(spark, data_dir).toPandas()
    )
    uniform_seeds = to_center_matrix(
        vectors.sample_random_seeds(spark, data_dir).toPandas()
    )
    assert len(np.unique(spread_seeds, axis=0)) == 8
    assert pairwise_squared_distances(points, spread_seeds).min(axis=0).max() == 0
    assert reference_kmeans_cost(points, spread_seeds) < reference_kmeans_cost(
        points, uniform_seeds
    )


def test_model_fit_converges_deterministically_with_correct_metrics(spark, data_dir):
    result_df = clustering.kmeans_model_fit(spark, data_dir)
    result_pdf = result_df.toPandas()
    points = features(data_dir)
    labels = assert_converged(points, to_center_matrix(result_pdf))
    clusters_pdf = result_pdf[result_pdf.dim == 0].sort_values("cluster_id")
    assert clusters_pdf.cluster_id.tolist() == list(range(8))
    assert clusters_pdf.n_points.tolist() == np.bincount(labels).tolist()
    assert clusters_pdf.cost.sum() == pytest.approx(
        reference_kmeans_cost(points, to_center_matrix(result_pdf))
    )
    assert_same_rows(clustering.kmeans_model_fit(spark, data_dir), result_df)


@pytest.mark.parametrize("n_distinct", [1, 3])
def test_center_count_is_capped_at_distinct_vector_count(spark, n_distinct):
    points_df = make_points_df(spark, 7 * [[0.1 * n, 0.3] for n in range(n_distinct)])
    assert mllib.train_centers(points_df, k=4).sizes.tolist() == n_distinct * [7]
    assert list(training.fit_each_k(points_df, (2, 4))) == [
        k for k in (2, 4) if k <= n_distinct
    ]


def test_model_uses_all_clusters_when_initialization_finds_too_few_candidates(spark):
    # Each sampling round picks only the farthest point, so MLlib ends up with too few candidates.
    points_df = make_points_df(spark, 500 * [[0]] + [[1000.0**n] for n in range(7)])
    predictions_df = mllib.predict(mllib.train_model(points_df, k=8), points_df)
    assert rows(predictions_df.select("prediction", "sq_dist").distinct()) == [
        (j, 0) for j in range(8)
    ]


def test_training_reseeds_empty_clusters(spark):
    points = np.random.default_rng(0).normal(size=(100, 2))
    initial_centers = Centers.numbered([[0, 0], [0, 0], [500, 500]])
    fit = training.settle(
        PointSet(make_points_df(spark, points)), {4: initial_centers}
    )[4]
    assert len(set(assert_converged(points, fit.centers.coordinates))) == 4


def test_cost_is_non_increasing_in_k(spark, data_dir):
    points, costs = features(data_dir), {}
    for k, centers_pdf in (
        clustering.kmeans_choose_k(spark, data_dir).toPandas().groupby("k")
    ):
        labels = assert_converged(points, to_center_matrix(centers_pdf))
        sizes = centers_pdf[centers_pdf.dim == 0].sort_values("cluster_id").n_points
        assert sizes.tolist() == np.bincount(labels, minlength=k).tolist()
        [costs[k]] = set(centers_pdf.total_cost)
        assert costs[k] == pytest.approx(
            reference_kmeans_cost(points, to_center_matrix(centers_pdf))
        )
    assert costs[2] >= costs[4] >= costs[8] >= costs[16]


def test_larger_k_in_local_minimum_is_warm_started_from_smaller_k(spark, monkeypatch):
    original_settle = training.settle

    def fit_from_local_minimum(points, starts, seed):
        suboptimal_centers = Centers.numbered([[50, 0], [50, 1], [50, 2]])
        return original_settle(
            points, {**starts, 3: suboptimal_centers} if 2 in starts else starts, seed
        )

    monkeypatch.setattr(training, "settle", fit_from_local_minimum)
    points_df = make_points_df(spark, [[x, y] for x in (0, 100) for y in (0, 1, 2)])
    costs = {k: fit.cost for k, fit in training.fit_each_k(points_df, (2, 3)).items()}
    assert costs == {2: 4.0, 3: 2.5}


def test_2d_model_assigns_each_point_to_nearest_center(spark, data_dir):
    result_pdf = (
        clustering.kmeans_model_run(spark, data_dir).toPandas().sort_values("point_id")
    )
    centers_pdf = result_pdf[["prediction", "center_x", "center_y"]].drop_duplicates()
    labels = assert_converged(
        read_plane_points(data_dir),
        centers_pdf.sort_values("prediction").to_numpy()[:, 1:],
    )
    assert result_pdf.prediction.tolist() == labels.tolist()


def test_kmeans_compare_returns_contingency_table(spark, data_dir):
    result_df = clustering.kmeans_compare(spark, data_dir)
    result_pdf = result_df.orderBy("cluster_id", "prediction").toPandas()
    assignments_pdf = (
        clustering.kmeans_run(spark, data_dir).orderBy("point_id").toPandas()
    )
    predictions = assert_converged(
        read_plane_points(data_dir), result_pdf[["model_x", "model_y"]].to_numpy()[:2]
    )
    expected = np.bincount(2 * assignments_pdf.cluster_id + predictions, minlength=4)
    assert result_pdf.n_points.tolist() == expected.tolist()
    assert set(result_pdf.seed_ids) == set(assignments_pdf.seed_ids)


@pytest.mark.parametrize(("n_points", "counts"), [(1, []), (3, [3, 0, 0, 0])])
def test_kmeans_compare_handles_identical_points(spark, tmp_path, n_points, counts):
    data_dir = write_tables(
        tmp_path, plane_points=[(n, 0.5, 2.0) for n in range(n_points)]
    )
    assert [
        row[2] for row in rows(clustering.kmeans_compare(spark, data_dir))
    ] == counts


def test_reloaded_model_labels_all_valid_embeddings(spark, data_dir, tmp_path):
    result_df = clustering.kmeans_model_predict(spark, data_dir, str(tmp_path))
    result_pdf = result_df.orderBy("vec_id").toPandas()
    valid_pdf = result_pdf.dropna()
    assert (
        result_pdf.vec_id.tolist()
        == read_matrix("embeddings", "vec_id", "vec_id", data_dir).tolist()
    )
    assert (
        valid_pdf.vec_id.tolist()
        == read_matrix(sql.EMBEDDINGS, "point_id", "1", data_dir).tolist()
    )

    points = read_matrix(sql.EMBEDDINGS, "vector", "point_id", data_dir)
    labels = valid_pdf.prediction
    assert set(labels) == set(range(10))
    distances = pairwise_squared_distances(
        points, [points[labels == j].mean(axis=0) for j in range(10)]
    )
    assigned_distances = distances[np.arange(len(points)), labels.astype(int)]
    assert (
        assigned_distances.sum() * (1 - 1e-9)
        <= valid_pdf.sq_dist.sum()
        <= assigned_distances.sum() * (1 + CONVERGENCE_TOLERANCE)
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (tmp_path / "model" / "metadata").exists()


def test_sampled_fit_approximates_full_fit_and_reports_exact_metrics(spark, data_dir):
    points = features(data_dir)
    initial_centers = read_matrix(sql.START_CENTERS, "center", "cluster_id", data_dir)
    result_pdf = clustering.approx_kmeans_fit(spark, data_dir).toPandas()
    clusters_pdf = result_pdf[result_pdf.dim == 0]
    assert clusters_pdf.n_points.sum() == len(points)
    assert clusters_pdf.cost.sum() == pytest.approx(
        reference_kmeans_cost(points, to_center_matrix(result_pdf))
    )
    assert clusters_pdf.cost.sum() <= 1.1 * reference_kmeans_cost(
        points, reference_lloyd(points, initial_centers, 10)
    )


def test_small_sample_captures_outliers_that_dominate_cost(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(20_000, 2)), [[1e5, 0], [1e5, 9]]]
    )
    initial_centers = np.array([[-1.0, 0], [0, 1], [3, 0]])
    fit = variants.fit_on_sample(
        make_points_df(spark, points), Centers.numbered(initial_centers), 10, 200
    )
    assert fit.cost <= 1.1 * reference_kmeans_cost(
        points, reference_lloyd(points, initial_centers, 10)
    )
