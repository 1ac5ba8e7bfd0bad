"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Every stage takes ``(spark, docs, sf_dir)`` and returns documents with the same columns. ``sf_dir``
holds the Parquet tables ``documents``, ``labels`` and ``benchmark``. See each stage's operator for
how it handles null ids, texts and sources, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.llm import (
    decision_list,
    decontamination,
    mixing,
    near_duplicates,
    pii,
    pii_labels,
)
from wordkin.llm.queries import SOURCE_WEIGHTS, read, read_documents, read_labels
from wordkin.runtime.scratch import create_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the trained decision list, including null and empty texts."""
    return decision_list.train(docs, read_labels(spark, sf_dir, "quality")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row (lowest id) per group."""
    return near_duplicates.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or reparameterised."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII without dropping rows, and update ``n_chars`` to the redacted text length."""
    redacted_df = pii.redact(
        docs, pii.learn(pii_labels.generate_synthetic_labels(docs))
    )
    length_cols = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return redacted_df.withColumns(length_cols)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with cyclic source weights of 5, 2 and 1, emitting each row at most twice."""
    return mixing.plan(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).take(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each to a new directory in ``output_dir`` for the next to read.

    Without ``output_dir``, results go to shared scratch space and are removed on application exit.
    """
    base_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
