"""The unit, word and pair counts behind every score, in a form that can be persisted and merged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup
from wordkin.operators.words.index import WordIndex
from wordkin.operators.words.pairing import count_pairs
from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class Counts:
    """Unit counts: in total, per word, and per word pair.

    ``words`` is ``(word, n_word)``. ``pairs`` is ``(word_a, word_b, n_ab)`` with word_a < word_b.
    """

    n_units: int
    words: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, word_sets: DataFrame) -> Counts:
        """Compute the counts for a full corpus."""
        index = WordIndex.of(word_sets)
        return cls(
            index.units.n_units,
            index.vocabulary.table.select("word", "n_word"),
            index.describe(index.pair_counts()).select("word_a", "word_b", "n_ab"),
        )

    @classmethod
    def of_increment(cls, word_sets: DataFrame, copies: str = "1") -> Counts:
        """Count a small batch of word sets, each weighted by ``copies``, which may be negative."""
        weighted_sets, metrics = checkpoint_with_metrics(
            word_sets.selectExpr("words", f"{copies} AS copies"),
            n_units="coalesce(sum(copies), 0)",
        )
        entries = weighted_sets.selectExpr("explode(words) AS word", "copies")
        return cls(
            metrics["n_units"],
            entries.groupBy("word")
            .agg(F.expr("sum(copies) AS n_word"))
            .filter("n_word != 0"),
            count_pairs(weighted_sets, weight="copies").filter("n_ab != 0"),
        )

    @classmethod
    def of_change(cls, removed: DataFrame, added: DataFrame) -> Counts:
        """Compute the count deltas from replacing the ``removed`` word sets with ``added``.

        Sets on both sides cancel out before pairing, so only a file's changed sets are paired.
        """
        deletes = removed.selectExpr("sort_array(words) AS words", "-1 AS sign")
        inserts = added.selectExpr("sort_array(words) AS words", "1 AS sign")
        deltas = deletes.union(inserts).groupBy("words").agg(F.expr("sum(sign) AS net"))
        return cls.of_increment(deltas.filter("net != 0"), copies="net")

    @classmethod
    def sum(cls, parts: Sequence[Counts]) -> Counts:
        """Sum the unit, word and pair counts across all parts."""
        words = reduce(DataFrame.unionByName, (part.words for part in parts))
        pairs = reduce(DataFrame.unionByName, (part.pairs for part in parts))
        return cls(
            sum(part.n_units for part in parts),
            words.groupBy("word").agg(F.expr("sum(n_word) AS n_word")),
            pairs.groupBy("word_a", "word_b").agg(F.expr("sum(n_ab) AS n_ab")),
        )

    def marginals(self) -> DataFrame:
        """Add ``n_a``, ``n_b`` and ``n_units`` to the pairs. Fails if a word has no count."""
        words = Lookup.of(self.words, load="n_word")
        pairs = words.stored(self.pairs)
        for side in "ab":
            counts = words.select(f"word AS word_{side}", f"n_word AS n_{side}")
            checked_count_sql = f"coalesce(n_{side}, raise_error(concat('no count for word ', word_{side})))"
            pairs = counts.join_stored(pairs, f"word_{side}", "left").withColumn(
                f"n_{side}", F.expr(checked_count_sql)
            )
        return pairs.withColumn("n_units", F.expr(f"{self.n_units}L"))


def word_marginals(word_sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the units with (``n_word``) and without (``n_not_word``) each word, per group."""
    # Append a null sentinel word to each unit so that a single pass counts both words and units.
    entries = word_sets.selectExpr(
        *by, "explode(concat(words, array(string(NULL)))) AS word"
    )
    word_counts = checkpoint(
        entries.groupBy(*by, "word").agg(F.expr("count(*) AS n_word"))
    )
    totals = word_counts.groupBy(*by).agg(
        F.expr("sum(n_word) FILTER (WHERE word IS NULL) AS n_units"),
        F.expr("count(*) AS n_rows"),
    )
    return (
        Lookup.of(totals, load="n_rows")
        .join(word_counts.filter("word IS NOT NULL"), by, match_nulls=by)
        .selectExpr(*by, "word", "n_word", "n_units - n_word AS n_not_word")
    )
