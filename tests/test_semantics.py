"""Test the sparse-vector operators against dense linear algebra references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import pairwise_squared_distances, make_word_sets_df
from tests.comparing import rows, run_sql
from wordkin.operators.semantics import (
    classifier,
    neighbors,
    projection,
    sparse_kmeans,
    themes,
)
from wordkin.operators.semantics.matrix import UnitVectors
from wordkin.operators.semantics.neighbors import nearest_neighbors
from wordkin.plans import inputs, semantics, sql
from wordkin.sources.tables import create_local_dataframe


def make_unit_vectors(spark, matrix: np.ndarray) -> UnitVectors:
    entries = [
        (i, f"{i:04d}", 1, j, float(matrix[i, j]))
        for i, j in np.argwhere(matrix).tolist()
    ]
    schema = "item bigint, name string, copies bigint, feature bigint, weight double"
    return UnitVectors.of(create_local_dataframe(spark, entries, schema))


def test_neighbors_match_brute_force_with_skewed_feature_and_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (300, 40)) * (
        rng.random((300, 40)) < 0.6 / np.arange(1, 41)
    )
    matrix[::3] = 0
    matrix[:, 0] += ~matrix.any(axis=1)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = []
    for i, cosines in enumerate(normalized @ normalized.T):
        order = np.argsort(-cosines.round(9), kind="stable")
        top_k = [j for j in order if j != i and cosines[j]][:4]
        expected += [
            (f"{i:04d}", rank, f"{j:04d}", cosines[j])
            for rank, j in enumerate(top_k, 1)
        ]

    result_df = nearest_neighbors(
        make_unit_vectors(spark, matrix), "name", k=4, shard_size=12
    )
    actual = rows(result_df.select("name", "rank", "neighbor", "cosine"))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_candidate_pair_fraction_decreases_as_vocabulary_grows(spark, monkeypatch):
    candidate_pairs = neighbors.candidate_pairs
    pair_fractions = []

    def spy_candidate_pairs(members_df, thresholds_df):
        pairs_df = candidate_pairs(members_df, thresholds_df)
        pair_fractions.append(pairs_df.distinct().count() / thresholds_df.count() ** 2)
        return pairs_df

    monkeypatch.setattr(neighbors, "candidate_pairs", spy_candidate_pairs)
    rng = np.random.default_rng(0)
    for n in (200, 3200):
        matrix = rng.random((n, n)) < 1 / np.arange(1, n + 1)
        weights = np.log(np.arange(2, n + 2)) + rng.random((n, n))
        nearest_neighbors(
            make_unit_vectors(spark, matrix * weights), "name", k=3, shard_size=50
        )
    assert pair_fractions[1] < pair_fractions[0] / 2 < 0.2


def test_candidate_pair_count_is_bounded_when_all_vectors_are_similar(
    spark, monkeypatch
):
    candidate_pairs = neighbors.candidate_pairs
    pair_counts = []

    def spy_candidate_pairs(members_df, thresholds_df):
        pairs_df = candidate_pairs(members_df, thresholds_df)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(neighbors, "candidate_pairs", spy_candidate_pairs)
    monkeypatch.setattr(neighbors, "CELLS_PER_BLOCK", 3000, raising=False)
    rng = np.random.default_rng(0)
    feature_densities = np.where(np.arange(200) < 20, 1, 0.03)
    matrix = rng.random((400, 200)) * (rng.random((400, 200)) < feature_densities)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    top_k = np.argsort(-normalized @ normalized.T)[:, 1:4]

    result_df = nearest_neighbors(
        make_unit_vectors(spark, matrix), "name", k=3, shard_size=100
    )
    actual = rows(result_df.select("name", "rank", "neighbor"))
    assert [int(neighbor) for _, _, neighbor in actual] == top_k.ravel().tolist()
    assert pair_counts[0] <= 400 * 4 * 4


def test_word_vectors_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(projection, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        semantics.word_vectors(spark, small_dir)


def test_empty_sparse_cluster_keeps_its_center(spark):
    # Clusters 0 and 1 start with the same center, so cluster 1 is empty until center 0 is updated.
    vectors = make_unit_vectors(
        spark, np.array([[1, 0], [1, 0], [0, 1], [0, 1], [0, 1]])
    )
    labels_df = sparse_kmeans.cluster_fixed_iterations(
        vectors, 2, F.col("item"), iterations=1
    )
    assert [cluster_id for _, cluster_id in rows(labels_df)] == [1, 1, 0, 0, 0]


def test_converged_clustering_has_no_empty_clusters(spark):
    # The first three vectors are so close that all of them are assigned to the first seed.
    matrix = np.array([[1, 0, 0], [1, 1e-7, 0], [1, 0, 1e-7], [0, 1, 0], [0, 0, 1]])
    labels_df = sparse_kmeans.cluster_until_converged(
        make_unit_vectors(spark, matrix), 3, F.col("item"), 0.0
    )
    assert sorted(cluster_id for _, cluster_id, _ in rows(labels_df)) == [0, 0, 0, 1, 2]


def test_all_items_are_assigned_when_seeds_are_heavily_duplicated(spark):
    entries = [(0, 1000, 0, 1.0), (1, 1000, 1, 1.0), (2, 1, 1, 2.0), (2, 1, 2, 1.0)]
    entries_df = create_local_dataframe(
        spark, entries, "item bigint, copies bigint, feature bigint, weight double"
    )
    labels_df = sparse_kmeans.cluster_until_converged(
        UnitVectors.of(entries_df), 2, F.col("item"), 0.04
    )
    assert [cluster_id for _, cluster_id, _ in rows(labels_df)] == [0, 1, 1]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "medium_dir"])
def test_word_vectors_are_near_optimal_orthonormal_projection(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    entries_pdf = run_sql(f"FROM {sql.CONTEXT_VECTORS}", data_dir).to_pandas()
    matrix = entries_pdf.pivot(index="word", columns="feature", values="pmi").fillna(0)
    result_pdf = semantics.word_vectors(spark, data_dir).toPandas()
    projected = result_pdf.pivot(index="word", columns="dim", values="value")
    assert projected.index.equals(matrix.index) and list(projected.columns) == list(
        range(16)
    )

    max_energy = np.square(np.linalg.svd(matrix, compute_uv=False)[:16]).sum()
    assert (
        0.97 * max_energy
        <= np.square(projected.to_numpy()).sum()
        <= (1 + 1e-9) * max_energy
    )
    basis = np.linalg.lstsq(matrix, projected)[0]
    np.testing.assert_allclose(matrix @ basis, projected, atol=1e-8)
    np.testing.assert_allclose(basis.T @ basis, np.eye(16), atol=1e-6)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_post_clusters_converge_and_report_distances_to_cluster_means(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    posts_pdf = run_sql(f"FROM {sql.POST_SETS}", data_dir).to_pandas()
    entries_pdf = posts_pdf.explode("words", ignore_index=True)
    doc_term_matrix = pd.crosstab(
        [entries_pdf.file_name, entries_pdf.post_idx], entries_pdf.words
    )
    weights = doc_term_matrix * np.log(len(posts_pdf) / doc_term_matrix.sum())
    matrix = weights.to_numpy() / np.linalg.norm(weights, axis=1, keepdims=True)

    result_pdf = (
        semantics.post_clusters(spark, data_dir)
        .toPandas()
        .set_index(["file_name", "post_idx"])
    )
    assert sorted(result_pdf.index) == list(doc_term_matrix.index)
    labels = result_pdf.cluster_id[doc_term_matrix.index].to_numpy()
    assert set(labels) == set(range(16))
    distances = pairwise_squared_distances(
        matrix, [matrix[labels == j].mean(axis=0) for j in range(16)]
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    np.testing.assert_allclose(
        result_pdf.sq_dist[doc_term_matrix.index], assigned_distances, atol=1e-12
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    distinct_vector_ids = np.unique(matrix, axis=0, return_inverse=True)[1]
    assert len(set(zip(distinct_vector_ids, labels))) == len(set(distinct_vector_ids))


def test_large_k_gives_one_cluster_per_distinct_post_and_skips_zero_vectors(spark):
    word_sets = [["all", "a"], ["a", "all"], ["all", "b"], ["all", "a", "b"], ["all"]]
    result_df = themes.cluster_units(make_word_sets_df(spark, word_sets), k=16)
    assert sorted(n for _, n in rows(result_df.groupBy("cluster_id").count())) == [
        1,
        1,
        2,
    ]
    assert {cluster_id for cluster_id, _ in rows(result_df)} == {0, 1, 2}


def test_held_out_topics_are_predicted(spark, medium_dir):
    # A seventh field makes the file unlabelled but leaves the true topic in its name for scoring.
    holdout_expr = (
        "if(pmod(hash(file_name), 4) = 0, concat(file_name, '.hidden'), file_name)"
    )
    word_sets_df = inputs.read_word_sets(spark, medium_dir, "post").withColumn(
        "file_name", F.expr(holdout_expr)
    )
    vectors = classifier.blog_vectors(
        word_sets_df, inputs.corpus(spark, medium_dir).count()
    )
    is_correct = [
        row.item.split(".")[3] == row.label
        for row in classifier.predict_labels(vectors).collect()
        if row.item.count(".") == 6 and "Unknown" not in row.item
    ]
    assert len(is_correct) > 20
    assert np.mean(is_correct) > 0.6
