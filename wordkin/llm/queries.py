"""Queries that take ``(spark, data_dir)`` and run each operator on a data directory's full tables.

The directory contains ``documents``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)`` and ``conversations(conv_id, turn, role, text)``, each stored as
``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.llm import (
    decision_list,
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    pii,
    pii_labels,
    quotations,
    rule_ensemble,
    secret_scan,
    toxicity,
)
from wordkin.llm.minhash import SimilarityConfig
from wordkin.llm.pii_patterns import PII_PATTERNS
from wordkin.sources.tables import repartition_if_small

DECISION_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read(spark, data_dir, "documents"), data_dir, "documents"
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    """Report counts by kind and a checksum of ``base_spans``, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email and IP addresses, card and phone numbers. Counts cover pattern matches only."""
    docs = read_documents(spark, data_dir)
    model = pii.learn(pii_labels.generate_synthetic_labels(docs))
    return _build_span_report(
        pii.find_spans(docs, model), F.col("base_spans"), PII_PATTERNS
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials. The counts and checksum cover assignments, access keys and hex strings."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        secret_scan.scan(read_documents(spark, data_dir)), base_spans, kinds
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(1, 3)
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _to_predictions(model.score(docs), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(2, 4)
    model = rule_ensemble.learn(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _to_predictions(model.score(docs), held_out)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the first quality rule that rejects it, if any."""
    docs = read_documents(spark, data_dir)
    results = decision_list.train(docs, read_labels(spark, data_dir, "quality")).judge(
        docs
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "reason")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    return decontamination.flag_contaminated(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability, holding out a tenth of the corpus from training."""
    scores = language_model.score(
        read_documents(spark, data_dir), trains=~_is_held_out(0, 10)
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        *count_cols,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    report = mixing.plan(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).report(docs)
    size_exprs = "size", "source_size", "target", "size * copies AS taken"
    return report.selectExpr("doc_id", *size_exprs, "source", "rate", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% bigram similarity threshold."""
    groups = near_duplicates.find_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(width=2)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def build_chat_records(turns: DataFrame) -> DataFrame:
    """Build one row per conversation, or chunk of a long one, with JSON messages in reply order."""
    return quotations.to_chats(quotations.link_replies(turns)).selectExpr(
        "conv_id",
        "part",
        "size(messages) AS n_messages",
        "size(array_compact(messages.reply_to)) AS n_replies",
        "to_json(messages) AS messages",
    )


def quote_free_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations in reply order with quoted text removed."""
    return build_chat_records(read(spark, data_dir, "conversations"))
