"""Nearest-centroid classification of sparse vectors with an optional ``label``.

A label's centroid is the mean of its item vectors. Cosine similarities are compared at nine decimal
places, and ties are broken by lowest label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions.blogs import extract_known_topic
from wordkin.functions.evaluation import evaluate_once, fast_round
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import top_k_per_group
from wordkin.operators.semantics.matrix import UnitVectors
from wordkin.runtime.scratch import checkpoint

DECIMALS = 9


def blog_vectors(word_sets: DataFrame, n_files: int) -> UnitVectors:
    """Build a TF-IDF vector per file, labeled by topic. TF is the number of posts with the word."""
    counts = checkpoint(
        word_sets.select(
            F.col("file_name").alias("item"),
            evaluate_once(F.col("words")).alias("words"),
        )
        .selectExpr("item", "explode(words) AS feature")
        .groupBy("item", "feature")
        .agg(F.expr("count(*) AS n_posts"))
    )
    doc_freqs = Lookup.of(
        counts.groupBy("feature").agg(F.expr("count(*) AS n_files")), "n_files"
    )
    weight = F.expr(f"n_posts * ln({n_files} / n_files) AS weight")
    label = extract_known_topic("item").alias("label")
    return UnitVectors.of(
        doc_freqs.join(counts, "feature").select("item", label, "feature", weight)
    )


def _label_dot_products(vectors: UnitVectors, item_filter: str) -> DataFrame:
    """Compute ``dot`` products between filtered items and each ``candidate`` label's vector sum.

    ``square`` is the squared norm of that sum. Labels that share no features with an item all tie
    at 0, so only the lowest label overall is included as a fallback.
    """
    entries = vectors.items.select("item", "label").join(vectors.entries, "item")
    query_entries = entries.filter(item_filter)
    label_sums = checkpoint(
        entries.filter("label IS NOT NULL")
        .groupBy(F.col("label").alias("candidate"), "feature")
        .agg(F.expr("sum(weight) AS total"))
    )
    squared_norms = label_sums.groupBy("candidate").agg(
        F.expr("sum(total * total) AS square")
    )
    norm_lookup = Lookup.of(
        squared_norms, load=str(vectors.items.n_rows), lowest="min(candidate)"
    )

    feature_counts = query_entries.groupBy("feature").agg(F.expr("count(*) AS n_items"))
    terms = Lookup.of(label_sums.join(feature_counts, "feature"), load="n_items").join(
        query_entries, "feature"
    )
    fallback_terms = vectors.items.table.filter(item_filter).select(
        "item", "label", F.lit(norm_lookup.measures["lowest"]), F.lit(0.0)
    )
    dot_products = (
        terms.selectExpr("item", "label", "candidate", "weight * total AS term")
        .union(fallback_terms)
        .groupBy("item", "label", "candidate")
        .agg(F.expr("sum(term) AS dot"))
    )
    return norm_lookup.join(dot_products, "candidate")


def _select_nearest_label(similarities: DataFrame) -> DataFrame:
    return top_k_per_group(
        similarities, ["item"], [fast_round("cosine", DECIMALS).desc(), "candidate"], 1
    )


def predict_labels(vectors: UnitVectors) -> DataFrame:
    """Return ``(item, label, cosine)`` for the nearest centroid of each unlabeled item."""
    similarities = _label_dot_products(vectors, "label IS NULL").selectExpr(
        "*", "dot / sqrt(square) AS cosine"
    )
    return _select_nearest_label(similarities).selectExpr(
        "item", "candidate AS label", "cosine"
    )


def confusion_matrix(vectors: UnitVectors) -> DataFrame:
    """Return ``(label, predicted, n_items)`` from leave-one-out cross-validation of labeled items.

    The dot product and norm have closed-form updates when a unit vector is removed from its label's
    sum, so all items are evaluated in one pass. ``predicted`` is null for items with no positive
    similarity to any centroid.
    """
    # The sum of the remaining unit vectors has a norm of at least 1, unless none remain.
    cosine_sql = """
        if(candidate = label, (dot - 1) / sqrt(greatest(square - 2 * dot + 1, 1)),
           dot / sqrt(square)) AS cosine
    """
    predicted = F.when(fast_round("cosine", DECIMALS) > 0, F.col("candidate")).alias(
        "predicted"
    )
    nearest = _select_nearest_label(
        _label_dot_products(vectors, "label IS NOT NULL").selectExpr("*", cosine_sql)
    )
    return nearest.groupBy("label", predicted).agg(F.expr("count(*) AS n_items"))
