"""Build and multiply sparse matrices derived from word counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions.scores import PAIR_SCORES
from wordkin.functions.vectors import array_per_dimension
from wordkin.operators.lookup import Lookup
from wordkin.operators.words.index import PAIR_IDS, WordIndex
from wordkin.operators.words.pairing import symmetrize_word_pairs
from wordkin.runtime.scratch import checkpoint, checkpoint_by_key


def context_matrix(index: WordIndex) -> DataFrame:
    """Build the word-context matrix, weighted by positive pointwise mutual information (PPMI).

    Items and features are word ids, so the matrix is symmetric. ``word`` holds the item's text.
    """
    positive_pairs = index.marginals().filter(PAIR_SCORES.above_chance())
    scored_pairs = positive_pairs.select(
        *PAIR_IDS, "word_a", "word_b", PAIR_SCORES.measure("pmi")
    )
    return symmetrize_word_pairs(scored_pairs, PAIR_IDS).selectExpr(
        "id_a AS item", "word_a AS word", "id_b AS feature", "pmi AS weight"
    )


@dataclass(frozen=True)
class UnitVectors:
    """A checkpointed sparse matrix with L2-normalized rows.

    ``items`` has one row per item, with ``n_entries`` and any item metadata columns from the input.
    """

    entries: DataFrame
    items: Lookup

    @classmethod
    def of(cls, entries: DataFrame) -> UnitVectors:
        """L2-normalize each item's weights, dropping items whose weights are all zero."""
        nonzero_entries = checkpoint_by_key(entries.filter("weight != 0"), "item")
        item_cols = [
            name for name in entries.columns if name not in ("feature", "weight")
        ]
        norms = nonzero_entries.groupBy(item_cols).agg(
            F.expr("sqrt(sum(weight * weight)) AS length"),
            F.expr("count(*) AS n_entries"),
        )
        items = Lookup.of(norms, load="n_entries")
        with_norms = items.select("item", "length").join(nonzero_entries, "item")
        return cls(
            checkpoint(
                with_norms.selectExpr("item", "feature", "weight / length AS weight")
            ),
            items.select(*item_cols, "n_entries"),
        )


def multiply(entries: DataFrame, dense: Lookup, width: int) -> DataFrame:
    """Multiply a stored matrix by ``(feature, vector)`` rows into ``(item, vector, n_entries)``."""
    return (
        dense.join_stored(entries, "feature")
        .groupBy("item")
        .agg(
            array_per_dimension("sum(weight * vector[{dim}])", width).alias("vector"),
            F.expr("count(*) AS n_entries"),
        )
    )
