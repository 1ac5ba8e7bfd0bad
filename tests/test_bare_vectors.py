"""Test k-means on vectors without IDs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.building import (
    pairwise_squared_distances,
    read_matrix,
    reference_lloyd,
    make_points_df,
)
from tests.comparing import rows
from wordkin.operators.clustering import bare
from wordkin.plans import clustering, sql
from wordkin.runtime.threads import map_concurrently


def make_vectors_df(spark, values):
    return make_points_df(spark, [[value] for value in values]).select("vector")


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_output_matches_reference_lloyd_from_seed_rows(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    actual = clustering.kmeans_bare_vectors(spark, data_dir, str(tmp_path)).toPandas()
    feature_columns = [f"x{dim}" for dim in range(12)]
    assert list(actual) == ["cluster_id", *feature_columns, "sq_dist", "seed_of"]
    points = actual[feature_columns].to_numpy()
    input_points = read_matrix(sql.FEATURE_POINTS, "vector", "point_id", data_dir)
    assert sorted(points.tolist()) == sorted(input_points.tolist())

    seeds = actual.dropna().sort_values("seed_of")
    assert list(seeds.seed_of) == [0, 1]
    centers = reference_lloyd(points, seeds[feature_columns].to_numpy(), 2)
    distances = pairwise_squared_distances(points, centers)
    assert list(actual.cluster_id) == list(distances.argmin(axis=1))
    np.testing.assert_allclose(actual.sq_dist, distances.min(axis=1), rtol=1e-9)
    stored_centers = rows(spark.read.parquet(str(tmp_path / "centers")))
    np.testing.assert_allclose(
        [center for _, center in stored_centers], centers, rtol=1e-9
    )


@pytest.mark.parametrize(
    ("values", "k"), [([7] * 50, 3), ([1, 1, 2], 5), ([1], 2), ([], 2)]
)
def test_each_cluster_has_exactly_one_seed_row(spark, values, k):
    sample = bare.draw(make_vectors_df(spark, values).repartition(3), k)
    seed_rows = rows(
        sample.rows.where("seed_of IS NOT NULL").select("seed_of", "vector")
    )
    assert seed_rows == list(enumerate(sample.centers.coordinates.tolist()))
    assert len(seed_rows) == min(k, len(values))
    assert rows(sample.rows.select("vector")) == [([value],) for value in values]


def test_sampling_is_independent_of_partitioning_and_row_order(spark):
    values = [value % 7 for value in range(60)]
    dfs = make_vectors_df(spark, values).coalesce(1), make_vectors_df(
        spark, values[::-1]
    ).repartition(5)
    first, second = (bare.draw(df, 12).centers.coordinates.tolist() for df in dfs)
    assert first == second


def test_vectors_are_sampled_in_proportion_to_frequency(spark):
    df = make_vectors_df(spark, [0] * 1000 + [1] * 500 + list(range(2, 1502)))
    samples = map_concurrently(
        spark, lambda seed: bare.draw(df, 300, seed).centers, range(4)
    )
    counts = Counter(
        min(value, 2) for centers in samples for value in centers.coordinates.ravel()
    )
    assert [counts[value] for value in range(3)] == pytest.approx(
        [400, 200, 600], abs=60
    )
