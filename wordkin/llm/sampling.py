"""Deterministic, size-limited sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm.documents import sanitized_text


def draw(df: DataFrame, key: str, sample_size: int, n_rows: int) -> DataFrame:
    """Sample up to ``sample_size`` of the ``n_rows`` rows, taking the lowest hashes of ``key``.

    Rows are prefiltered by a hash threshold to keep the final sort small.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    candidates = df.filter(normalized_hash < (2 * sample_size + 100) / max(n_rows, 1))
    return candidates.orderBy(normalized_hash, key).limit(sample_size)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return up to ``max_examples`` ``(text, label)`` rows, given ``labels(doc_id, label)``.

    Labels other than 0 and 1 are ignored, as are IDs with conflicting labels. If an ID has several
    texts, the lexicographically smallest is used.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = draw(valid_labels, "doc_id", max_examples, valid_labels.count())
    return (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", F.col("label").cast("int"))
    )
