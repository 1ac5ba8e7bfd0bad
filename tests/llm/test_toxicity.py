"""Test the FTRL update against hand-computed values, and model accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    make_documents_df,
    make_labels_df,
    prose,
)
from wordkin.llm import queries, toxicity
from wordkin.llm.toxicity import FtrlParams


def test_single_ftrl_update_matches_hand_computed_weights():
    # The gradients are -0.5, -2 and -0.5. The last does not exceed the L1 threshold.
    learner = FtrlParams(alpha=2, beta=1, l1=1, l2=0.5, epochs=1, min_updates=1)
    weights = learner.fit(
        [np.arange(3)], np.ones(1), values=np.array([1.0, 4.0, 1.0, 1.0])
    )
    assert weights == pytest.approx([0.5 / (1.5 / 2 + 0.5), 1 / (3 / 2 + 0.5), 0, 0])


def test_ngrams_ignore_case_and_punctuation_and_do_not_span_documents():
    batched = toxicity.hash_ngrams(pa.array(["You, RÖTTER!", "", "go away now"]))
    per_doc = [
        toxicity.hash_ngrams(pa.array([text])) for text in ("you rötter", "go away now")
    ]
    assert sorted(batched) == sorted(
        [*per_doc[0], *(per_doc[1] + (2 << toxicity.FEATURE_BITS))]
    )


def test_learns_skip_grams_across_shards_with_sparse_weights(spark, monkeypatch):
    # Both classes use the same words, so only word order distinguishes them.
    labels = random.Random(0).choices([0, 1], [3, 1], k=600)
    phrases = ("turnip {} you", "you {} turnip")
    texts = [
        f"{prose(n)} {phrases[label].format(n)} {prose(~n)}"
        for n, label in enumerate(labels)
    ]
    docs_df = make_documents_df(spark, texts)
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 150_000)
    model = toxicity.train_toxicity_model(docs_df, make_labels_df(spark, labels[:400]))
    assert [
        int(score >= 0.7)
        for score in collect_column_by_id(model.score(docs_df), "score")
    ] == labels
    assert len(model.weights) < 20


def test_detects_rare_insults_regardless_of_shard_count(any_spark, monkeypatch):
    # The insults are synthetic. Each appears in eight training texts and one held-out text.
    insults = [prose(-n, 1) + "z" for n in range(1000, 1010)]
    texts = [f"{prose(n)} {insults[n % 10] if n < 80 else ''}" for n in range(800)] + [
        ""
    ]
    labels_df = make_labels_df(any_spark, [int(n < 80) for n in range(len(texts))])
    held_out = pa.array(
        [f"{prose(2000 + n)} {insult}" for n, insult in enumerate([*insults, ""])]
    )

    models = []
    for shard_bytes in (toxicity.SHARD_BYTES, 30_000):
        monkeypatch.setattr(toxicity, "SHARD_BYTES", shard_bytes)
        model = toxicity.train_toxicity_model(
            make_documents_df(any_spark, texts), labels_df
        )
        assert (model.probabilities(held_out) >= 0.7).tolist() == [True] * 10 + [False]
        models.append(
            (model.intercept, model.features.tolist(), model.weights.tolist())
        )
    assert models[0] == models[1]


def test_toxicity_query_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    labels_df = queries.read(spark, medium_dir, "labels")
    joined_df = scores_df.join(labels_df, "doc_id")
    held_out = joined_df.where("held_out").toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.5
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03

    flipped_df = joined_df.select(
        "doc_id", F.expr("if(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_documents(spark, medium_dir).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == rows(scores_df)


@pytest.mark.parametrize("labels", [[], [0] * 6, [None, 1, 0, 7, 1, 0]])
def test_scores_all_edge_case_rows(odd_docs, labels):
    model = toxicity.train_toxicity_model(
        odd_docs, make_labels_df(odd_docs.sparkSession, labels)
    )
    scores = [row.score for row in model.score(odd_docs).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 if labels else score == 0.5 for score in scores)


def test_empty_input_returns_no_scores(spark, no_docs):
    assert (
        toxicity.train_toxicity_model(no_docs, make_labels_df(spark, [1]))
        .score(no_docs)
        .collect()
        == []
    )
