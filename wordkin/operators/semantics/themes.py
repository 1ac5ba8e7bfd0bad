"""Cluster words and posts by word co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.clustering.seeding import DEFAULT_SEED
from wordkin.operators.lookup import Lookup
from wordkin.operators.semantics import sparse_kmeans
from wordkin.operators.semantics.matrix import UnitVectors, context_matrix
from wordkin.operators.words.index import CheckpointedUnits, WordIndex


def cluster_words(
    index: WordIndex, k: int, iterations: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-means on the words' context vectors and return ``(word, cluster_id)``."""
    vectors = UnitVectors.of(context_matrix(index))
    seed_order = F.expr(f"md5(concat('{seed}:', word))")
    labels = sparse_kmeans.cluster_fixed_iterations(vectors, k, seed_order, iterations)
    return vectors.items.join(labels, "item").select("word", "cluster_id")


def cluster_units(
    word_sets: DataFrame, k: int, max_misplaced: float = 0.04
) -> DataFrame:
    """Cluster units by IDF-weighted words, replacing ``words`` with ``cluster_id`` and ``sq_dist``.

    Units with identical word sets are deduplicated into one item weighted by their count. Units
    with no word of nonzero IDF are dropped.
    """
    key_cols = [name for name in word_sets.columns if name != "words"]
    units = CheckpointedUnits.of(
        word_sets.selectExpr(
            "*", "md5(array_join(sort_array(words), ' ')) AS fingerprint"
        )
    )
    distinct_sets = units.rows.groupBy(
        "fingerprint", F.sort_array("words").alias("words")
    ).agg(F.expr("min(unit_id) AS item"), F.expr("count(*) AS copies"))
    item_cols = ("item", "fingerprint", "copies")
    entries = WordIndex(units).vocabulary.join(
        distinct_sets.selectExpr(*item_cols, "explode(words) AS word"), "word"
    )
    idf_sql = f"ln({units.n_units} / n_word) AS weight"
    vectors = UnitVectors.of(
        entries.selectExpr(*item_cols, "word_id AS feature", idf_sql)
    )
    labels = sparse_kmeans.cluster_until_converged(
        vectors, k, F.col("fingerprint"), max_misplaced
    )
    return (
        Lookup.of(vectors.items.join(labels, "item"), load="copies")
        .join(units.rows.select(*key_cols, "fingerprint"), "fingerprint")
        .select(*key_cols, "cluster_id", "sq_dist")
    )
