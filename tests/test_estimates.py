"""Test that estimates stay within their error bounds of the exact values."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from tests.building import make_texts_df, make_word_sets_df
from tests.comparing import physical_plan, rows, run_sql
from wordkin.operators.words import sketches
from wordkin.plans import association, corpus, estimates, runs, sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, share: float, abs_tol: int):
    return np.abs(estimate - exact) <= np.maximum(share * exact, abs_tol)


def test_approx_summary_is_within_tolerance(spark, data_dir):
    exact = run_sql(corpus.CORPUS_SUMMARY_SQL, data_dir).to_pandas()
    joined = estimates.approx_corpus_summary(spark, data_dir).toPandas().merge(exact)
    assert len(joined) == 2
    assert is_within_tolerance(joined.approx_words, joined.n_words, 0.05, 2).all()
    assert is_within_tolerance(joined.approx_pairs, joined.n_pairs, 0.05, 2).all()


def test_approx_summary_is_zero_for_empty_corpus(spark, empty_dir):
    actual = estimates.approx_corpus_summary(spark, empty_dir)
    assert rows(actual) == [("post", 0, 0, 0), ("sentence", 0, 0, 0)]


def test_summary_estimates_ten_billion_pairs_without_materializing_them(spark):
    n = 100_000
    actual = sketches.estimate_summary(
        make_texts_df(spark, [" ".join(f"w{i}" for i in range(n)), "a b"])
    )
    assert all(
        is_within_tolerance(row.approx_pairs, n * (n - 1), 0.05, 0)
        for row in actual.collect()
    )


def test_error_tolerance_controls_number_of_generated_pairs(spark, monkeypatch):
    original_pairs_within = sketches.pairs_within
    generated_counts = []

    def pairs_within_spy(*args):
        generated_counts.append(original_pairs_within(*args).count())
        return original_pairs_within(*args)

    monkeypatch.setattr(sketches, "pairs_within", pairs_within_spy)
    posts = make_texts_df(
        spark, (" ".join(f"p{n}w{i}" for i in range(50)) for n in range(200))
    )
    for tolerance in (0, 0.01):
        actual = sketches.estimate_summary(posts, tolerance).collect()
        assert all(
            is_within_tolerance(row.approx_pairs, 200 * 50 * 49, 0.05, 0)
            for row in actual
        )
    assert generated_counts[0] == 200 * 50 * 49 > 15 * generated_counts[1]


def test_approx_partner_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT word, count(*) AS n_posts, len(list_distinct(flatten(list(words)))) - 1 AS n
            FROM (SELECT unnest(words) AS word, words FROM {sql.POST_SETS}) GROUP BY word""",
        data_dir,
    ).to_pandas()
    actual = estimates.approx_word_partner_counts(spark, data_dir).toPandas()
    joined = actual.merge(exact)
    assert len(joined) == len(actual) == len(exact)
    assert is_within_tolerance(joined.approx_partners, joined.n, 0.1, 2).all()


def test_merge_parallelism_scales_with_unit_count_despite_single_input_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "BYTES_MERGED_PER_TASK", 1 << 20, raising=False)
    n_tasks = []
    for n_units in (40, 400):
        word_sets_df = make_word_sets_df(
            spark, n_units * [[f"w{n}" for n in range(100)]]
        ).coalesce(1)
        actual = sketches.estimate_partner_counts(word_sets_df)
        n_tasks += map(
            int,
            re.findall(r"partitioning\(unit_id#\w+, (\d+)\)", physical_plan(actual)),
        )
        assert {row[1:] for row in rows(actual)} == {(n_units, 99)}
    assert n_tasks[1] >= 8 * n_tasks[0]


def test_approx_requested_pair_counts_are_within_error_bound(spark, data_dir):
    exact = run_sql(association.REQUESTED_PAIR_SCORES_SQL, data_dir).to_pandas()
    summary = run_sql(corpus.CORPUS_SUMMARY_SQL, data_dir).to_pandas().set_index("unit")
    joined = (
        estimates.approx_requested_pair_counts(spark, data_dir).toPandas().merge(exact)
    )
    overcount = joined.approx_count - joined.n_ab
    is_invalid_pair = (
        joined.word_a.isna() | joined.word_b.isna() | (joined.word_a == joined.word_b)
    )
    assert len(joined) == len(exact)
    assert (overcount >= 0).all() and (overcount[is_invalid_pair] == 0).all()
    assert (
        overcount <= math.ceil(1e-5 * summary.n_pair_occurrences["post"] / 2)
    ).mean() >= 0.99


def test_sketch_size_is_independent_of_input(spark):
    pair_sketches = (
        sketches.sketch_pair_counts(make_word_sets_df(spark, sets))
        for sets in ([], ["abcdefgh"])
    )
    assert (
        len({sketch.selectExpr("sum(size(cells))").first() for sketch in pair_sketches})
        == 1
    )


def test_approx_score_quantiles_are_within_rank_error(spark, data_dir):
    query = f"{runs.SIMILARITY_BY_POST_SQL} WHERE word_a < word_b AND a < n AND b < n"
    scores = np.sort(run_sql(query, data_dir)["similarity"])
    actual = rows(estimates.approx_score_quantiles(spark, data_dir))
    assert [pct for pct, _, _ in actual] == [1, 10, 25, 50, 75, 90, 99]
    for pct, value, n_pairs in actual:
        low = math.floor((pct - 0.1) * n_pairs / 100)
        high = math.ceil((pct + 0.1) * n_pairs / 100)
        assert n_pairs == len(scores)
        assert scores[max(low, 1) - 1] - 1e-12 <= value <= scores[high - 1] + 1e-12
