"""End-to-end pipeline test on known cases, plus per-stage tests on edge-case and empty inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import rows
from tests.llm.corpora import prose
from wordkin.sources.tables import create_local_dataframe

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    clean_texts = [prose(seed, 200 - 5 * seed) for seed in range(30)]
    low_quality_texts = [
        prose(seed, seed).replace(" ", " | ") for seed in range(30, 40)
    ]
    benchmark_item = prose(99, 30)
    # The email address is synthetic.
    cases = [
        clean_texts[0],
        clean_texts[1] + " more",
        f"{prose(40)} {benchmark_item}",
        f"{prose(41)} ann@example.org",
    ]
    input_rows = [
        (i, text, "en", f"s{i % 3}", len(text))
        for i, text in enumerate(clean_texts + low_quality_texts + cases)
    ]
    tables = {
        "documents": (
            input_rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(i, int(i < 30)) for i in range(10, 36)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(0, benchmark_item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        create_local_dataframe(spark, *table).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in STAGES]
    assert {tuple(df.columns) for df in stage_outputs} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    assert [rows(df) for df in stage_outputs[:3]] == [
        input_rows[:30] + input_rows[start:] for start in (40, 42, 43)
    ]
    redacted_text = f"{prose(41)} [EMAIL]"
    assert rows(stage_outputs[3]) == [
        *input_rows[:30],
        (43, redacted_text, "en", "s1", len(redacted_text)),
    ]
    assert set(rows(mixed_df)) <= set(rows(stage_outputs[3]))
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts["s0"] == 20 > source_counts["s1"] > source_counts["s2"] > 0


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_columns_of_edge_case_rows(odd_docs, small_dir, name):
    result_df = STAGES[name](odd_docs.sparkSession, odd_docs, small_dir)
    assert result_df.dtypes == odd_docs.dtypes
    assert (
        result_df.filter(
            (F.col("doc_id") == -8) & (F.col("document") == "extra")
        ).count()
        > 0
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, no_docs, small_dir, name):
    result_df = STAGES[name](spark, no_docs, small_dir)
    assert (result_df.dtypes, result_df.collect()) == (no_docs.dtypes, [])
