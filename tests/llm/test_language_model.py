"""Tests of the Pitman-Yor sampler against exact distributions and of its scores against counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    make_documents_df,
    read_rows,
)
from wordkin.llm import exchange, gram_counts, language_model, queries, seating
from wordkin.llm.batches import splitmix64
from wordkin.llm.pitman_yor import Prior

KEYS = splitmix64(np.arange(40_000))


@pytest.mark.parametrize("shape", [0.3, 1.0, 40.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = seating.sample_gamma(np.full(len(KEYS), shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


def test_stirling_numbers_count_weighted_seatings():
    assert np.exp(seating.log_stirling(3, 0.25)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize("customers", [2, 30, 400])
@pytest.mark.parametrize("appeal", [0.05, 3.0, 200.0])
def test_table_counts_match_conditional_distribution(customers, appeal):
    table_counts = np.arange(customers + 1)
    log_weights = seating.log_stirling(customers, 0.8)[
        customers
    ] + table_counts * math.log(appeal)
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ table_counts
    std = math.sqrt(probabilities @ (table_counts - mean) ** 2)
    samples = seating.sample_table_counts(
        np.full(len(KEYS), customers), np.full(len(KEYS), appeal), 0.8, KEYS
    )
    tolerance = 0.05 if customers <= seating.MAX_EXACT_CUSTOMERS else 0.005 * customers
    assert (samples.mean(), samples.std()) == pytest.approx((mean, std), abs=tolerance)


def test_sampler_approximates_exact_posterior_predictive(spark):
    # Six empty texts give six end tokens in one context (six customers in a single CRP restaurant).
    prior = Prior(0.5, 1.0, 0.5, 1.0)
    stirling = np.exp(seating.log_stirling(6, 0.5))

    def seating_weight(n_customers: int, n_tables: int) -> float:
        new_table_weight = math.prod(1 + 0.5 * table for table in range(n_tables))
        return (
            stirling[n_customers, n_tables]
            * new_table_weight
            / math.factorial(n_customers)
        )

    states = [
        (n_tables, n_parent_tables)
        for n_tables in range(1, 7)
        for n_parent_tables in range(1, n_tables + 1)
    ]
    weights = [
        seating_weight(6, t) * seating_weight(t, parent_t) * 0.5**parent_t
        for t, parent_t in states
    ]
    unknown_probs = [
        (1 + t / 2) / 7 * (1 + parent_t / 2) / (1 + t) / 2 for t, parent_t in states
    ]
    end_probs = [
        (t - parent_t / 2 + (1 + parent_t / 2) / 2) / (1 + t) for t, parent_t in states
    ]
    expected = np.average(unknown_probs, weights=weights) * np.average(
        end_probs, weights=weights
    )

    docs = make_documents_df(spark, [""] * 6 + ["new"])
    scores_df = language_model.score(
        docs, F.col("doc_id") < 6, prior, burn_in=2, samples=12
    )
    assert 10 ** collect_column_by_id(scores_df, "score")[6] == pytest.approx(
        expected, rel=0.2
    )


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "a", "", "", "a a", "", "", "", "a", "", "", ""] * 30
    texts = [
        " ".join(words)
        for n in range(8)
        for words in product(["a", "unknown"], repeat=n)
    ]
    docs = make_documents_df(spark, train_texts + texts)
    scores = collect_column_by_id(
        language_model.score(docs, F.col("doc_id") < len(train_texts)), "score"
    )
    assert sum(10**score for score in scores[len(train_texts) :]) == pytest.approx(
        1, abs=1e-4
    )


def test_learns_word_order_regardless_of_partitioning_and_routing(spark, monkeypatch):
    rng = random.Random(0)
    sequences = [
        [f"w{(start + i) % 50}" for i in range(30)]
        for start in rng.choices(range(50), k=99)
    ]
    texts = [" ".join(words) for words in [*sequences, rng.sample(sequences[-1], 30)]]
    docs = make_documents_df(spark, texts)
    is_train = F.col("doc_id") < 98
    scores_df = language_model.score(docs, is_train)
    *_, ordered_perplexity, shuffled_perplexity = collect_column_by_id(
        scores_df, "perplexity"
    )
    assert ordered_perplexity < 3 and shuffled_perplexity > 50

    monkeypatch.setattr(gram_counts, "BLOCK_BYTES", 500)
    repartitioned_df = language_model.score(docs.repartition(3), is_train)
    assert collect_column_by_id(repartitioned_df, "score") == collect_column_by_id(
        scores_df, "score"
    )

    monkeypatch.setattr(gram_counts, "TOKENS_PER_SHARD", 400)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 2)
    multi_hop_df = language_model.score(docs, is_train)
    assert sorted(multi_hop_df.collect()) == sorted(scores_df.collect())


def test_scores_all_edge_case_rows(odd_docs):
    scores = language_model.score(odd_docs, F.col("doc_id") > 0).collect()
    expected_lengths = [
        len((text or "").encode().split()) + 1 for _, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(row.n_tokens for row in scores) == sorted(expected_lengths)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_handles_empty_training_set(spark, no_docs):
    assert (
        language_model.score(no_docs, F.lit(True), burn_in=0, samples=1).collect() == []
    )
    row = language_model.score(
        make_documents_df(spark, ["a b"]), F.lit(False), burn_in=0
    ).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)


def test_query_matches_reference_counts_and_beats_unigram_baseline(spark, medium_dir):
    documents = read_rows(medium_dir, "documents")
    tokens = {
        row["doc_id"]: [*row["text"].encode().lower().split(), None]
        for row in documents
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = train_counts.total()

    scores = queries.language_model_scores(spark, medium_dir).collect()
    assert len(scores) == len(tokens)
    for row in scores:
        token_counts = np.array([train_counts[token] for token in tokens[row.doc_id]])
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            (token_counts > 0).sum(),
            total,
        )
        baseline = np.log10(
            (token_counts + 0.1) / (total + 0.1 * (len(train_counts) + 1))
        ).sum()
        assert row.base_score == pytest.approx(baseline)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
