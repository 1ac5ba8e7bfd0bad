"""Test text statistics against SQL, and both rule learners on synthetic and held-out data."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, physical_plan, rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_labels_df, prose
from tests.odd_tables import write_tables
from wordkin.llm import decision_list, queries, rule_ensemble, statements
from wordkin.llm.sampling import sample_labelled_documents
from wordkin.llm.text_statistics import FEATURES, Condition, Examples, Rule
from wordkin.sources.tables import create_local_dataframe


def make_synthetic_examples(seed: int, n: int, noise: float) -> Examples:
    """Generate noisy examples labelled 0 if feature 0 is high, or if 1 is low and 2 is high."""
    rng = np.random.default_rng(seed)
    values = rng.random((n, len(FEATURES)))
    is_low_quality = (values[:, 0] > 0.85) | (
        (values[:, 1] < 0.3) & (values[:, 2] > 0.5)
    )
    return Examples(values, (is_low_quality == (rng.random(n) < noise)).astype(float))


def test_text_counts_match_sql(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b\t",
        "b\n",
        "😀#\r\n",
        "\x0b",
        "x\xa0|y ",
        "a b a b a b a b a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "a " * 8, "a " * 9, f"{prose(0, 8)} {prose(1, 30)} {prose(0, 8)}"]
    edge_case_dir = write_tables(tmp_path, documents=list(enumerate(texts)))
    for data_dir in (small_dir, edge_case_dir):
        classified_df = decision_list.DecisionList(()).judge(
            queries.read_documents(spark, data_dir)
        )
        count_columns = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        actual_df = classified_df.select("doc_id", *count_columns, "base_failed")
        assert_matches_sql(actual_df, statements.TEXT_COUNTS_SQL, data_dir)


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(spark, map(str, range(1000)))
    assert (
        sample_labelled_documents(
            docs_df, make_labels_df(spark, [1] * 5000), 40
        ).count()
        == 40
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 5),
        (4, 0),
        (4, None),
    ]
    sample_df = sample_labelled_documents(
        docs_df.union(docs_df),
        create_local_dataframe(spark, labels, "doc_id long, label int"),
        9,
    )
    assert rows(sample_df) == [("0", 1), ("4", 0)]


def test_rule_keeps_only_tightest_conditions():
    bounds = [(True, 1), (False, 9), (True, 3), (False, 7)]
    rule = Rule.of(Condition("words", *bound) for bound in bounds)
    assert str(rule) == "words <= 7 and words > 3"


def test_sequential_covering_recovers_short_rules_despite_noise():
    rules = decision_list.fit_sequential_covering(
        make_synthetic_examples(0, 3000, 0.02), min_precision=0.9, min_support=10
    ).rules
    held_out = make_synthetic_examples(1, 3000, 0)
    rejected = np.any([rule.covers(held_out) for rule in rules], axis=0)
    assert (rejected != held_out.labels).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 12


def test_lasso_weights_satisfy_optimality_conditions():
    examples = make_synthetic_examples(0, 500, 0.1)
    features = examples.values > 0.7
    intercept, *weights = rule_ensemble.fit_lasso_logistic(
        features, examples.labels, penalty=4
    )
    residuals = examples.labels - 1 / (1 + np.exp(-intercept - features @ weights))
    assert abs(residuals.sum()) < 1 and 0 in weights and any(weights)
    for weight, gradient in zip(weights, residuals @ features):
        assert gradient == pytest.approx(4 * np.sign(weight), abs=1e-3 if weight else 4)


def test_rule_ensemble_is_accurate_and_sparse():
    examples = make_synthetic_examples(0, 3000, 0.02)
    held_out = make_synthetic_examples(1, 3000, 0)
    model = rule_ensemble.fit(examples, n_trees=30, depth=3, penalty=5)
    log_odds = model.intercept + sum(
        w * rule.covers(held_out) for rule, w in model.weights.items()
    )
    assert ((log_odds > 0) == held_out.labels).mean() > 0.99
    assert (
        len(model.weights) < len(rule_ensemble.generate_tree_rules(examples, 30, 3)) / 5
    )


def test_classifies_held_out_documents_without_python_udfs(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    labels_df = queries.read(spark, medium_dir, "labels")
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).mean() > 0.96
    assert not re.search("Python|Arrow", physical_plan(scores_df))


def test_rules_reject_only_low_quality_held_out_documents(spark, medium_dir):
    docs_df = queries.read_documents(spark, medium_dir)
    labels_df = queries.read_labels(spark, medium_dir, "quality")
    classified_df = decision_list.train(
        docs_df, labels_df.where("doc_id % 2 = 0")
    ).judge(docs_df)
    held_out = (
        classified_df.where("doc_id % 2 = 1 AND NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        held_out.kept[held_out.label == 1].all()
        and held_out.kept[held_out.label == 0].mean() < 0.2
    )
    assert not re.search("Python|Arrow", physical_plan(classified_df))
    assert (
        queries.quality_rules(spark, medium_dir).where("base_failed AND kept").isEmpty()
    )


@pytest.mark.parametrize("labels", [[], [1] * 6, [None, 0, 0, 7, 0, 1]])
def test_classifies_all_edge_case_rows(odd_docs, labels):
    labels_df = make_labels_df(odd_docs.sparkSession, labels)
    predictions = decision_list.train(odd_docs, labels_df).judge(odd_docs).collect()
    assert sorted(row.kept for row in predictions) == 5 * [False] + 6 * [True]
    scores = [
        row.score
        for row in rule_ensemble.learn(odd_docs, labels_df).score(odd_docs).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 < score < 1 if labels else score == 0.5 for score in scores)


def test_empty_input_returns_no_predictions(spark, no_docs):
    labels_df = make_labels_df(spark, [0, 1])
    assert decision_list.train(no_docs, labels_df).judge(no_docs).collect() == []
    assert rule_ensemble.learn(no_docs, labels_df).score(no_docs).collect() == []
