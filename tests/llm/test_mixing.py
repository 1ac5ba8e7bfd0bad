"""Tests for hand-computed source targets, dual optimality conditions and copy-count rounding."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_ROWS
from wordkin.llm import mixing, queries
from wordkin.sources.tables import create_local_dataframe

SCHEMA = "doc_id long, text string, source string, merit double"


def corpus(spark, docs_per_source: dict):
    rng = random.Random(0)
    sources = [
        source for source, n_docs in docs_per_source.items() for _ in range(n_docs)
    ]
    input_rows = (
        (i, "w " * rng.randint(1, 40), s, rng.random()) for i, s in enumerate(sources)
    )
    return create_local_dataframe(spark, input_rows, SCHEMA)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = corpus(spark, {"b": 2, None: 1, "Z": 1, "é": 1, "a": 3})
    weights = dict(mixing.cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Budget is 1.5 * 200 words. Capping a at 20 pushes b from 75 past its cap of 160; c gets 120.
    sizes = {"a": 10, "b": 80, "c": 110}
    docs = create_local_dataframe(
        spark, [(0, "w " * n, source, 0.0) for source, n in sizes.items()], SCHEMA
    )
    report_df = mixing.plan(docs, mixing.cyclic_weights(docs, (5, 2, 1))).report(docs)
    actual = rows(report_df.select("source", "source_size", "target", "copies"))
    assert actual == [("a", 10, 20, 2), ("b", 80, 160, 2), ("c", 110, 120, 1)]


def test_rates_are_exponentially_tilted_and_meet_all_constraints(spark):
    docs = corpus(spark, {"a": 500, "b": 250, None: 250})
    config = mixing.MixConfig(
        scale=1.2, prior="1 + doc_id % 2", moments=[("merit", 0.58)]
    )
    mix = mixing.plan(docs, mixing.cyclic_weights(docs, (5, 2, 1)), config)
    report = (
        mix.report(docs)
        .join(docs.select("doc_id", "merit"), "doc_id")
        .toPandas()
        .fillna("c")
    )
    report["words"] = report["size"] * report["rate"]
    assert np.average(report["merit"], weights=report["words"]) == pytest.approx(0.58)
    assert report["rate"].max() == 2
    for _, group in report.groupby("source"):
        assert group["words"].sum() == pytest.approx(group["target"].max())
        uncapped = group[group["rate"] < 2]
        intercepts = (
            np.log(uncapped["rate"] / (1 + uncapped["doc_id"] % 2))
            - mix.tilt[0] * uncapped["merit"]
        )
        assert np.ptp(intercepts) < 1e-6
    assert (abs(report["copies"] - report["rate"]) < 1).all()


def test_rejects_infeasible_moment_constraints(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STEPS", 4)
    docs = corpus(spark, {"a": 20})
    with pytest.raises(ValueError, match="no sampling rates"):
        mixing.plan(
            docs,
            mixing.cyclic_weights(docs, [1]),
            mixing.MixConfig(moments=[("merit", 3)]),
        )


def test_query_meets_targets_within_half_a_document(spark, shuffling_spark, medium_dir):
    result_df = queries.source_mix(spark, medium_dir)
    report = result_df.toPandas()
    assert (report["taken"] <= 2 * report["size"]).all()
    per_source = report.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert per_source["target"].sum() == pytest.approx(1.5 * report["size"].sum())
    assert (
        abs(per_source["taken"] - per_source["target"]) <= per_source["size"] / 2
    ).all()
    assert rows(queries.source_mix(shuffling_spark, medium_dir)) == rows(result_df)


def test_edge_case_sample_count_matches_reported_copies(odd_docs):
    mix = mixing.plan(odd_docs, mixing.cyclic_weights(odd_docs, (5, 2, 1)))
    report = mix.report(odd_docs).collect()
    sampled_df = mix.take(odd_docs)
    assert len(report) == len(EDGE_CASE_ROWS)
    assert all(row.copies == 0 for row in report if row.size == 0)
    assert sampled_df.dtypes == odd_docs.dtypes
    assert sampled_df.count() == sum(row.copies for row in report) > 0


def test_empty_input_returns_empty_mix(no_docs):
    assert (
        mixing.plan(no_docs, mixing.cyclic_weights(no_docs, [1]))
        .take(no_docs)
        .collect()
        == []
    )
