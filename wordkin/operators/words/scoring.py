"""Scores for a table of marginals: unordered pairs with ``n_a``, ``n_b``, ``n_ab``, ``n_units``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import fast_round
from wordkin.functions.scores import MEASURES, PAIR_SCORES
from wordkin.operators.ranking import correlations
from wordkin.operators.words.pairing import symmetrize_word_pairs

PAIR_COLUMNS = ("word_a", "word_b")


def ordered_marginals(marginals: DataFrame) -> DataFrame:
    """Return both orders of each pair, with every count and its complement."""
    counts = symmetrize_word_pairs(
        marginals.select(*PAIR_COLUMNS, "n_a", "n_b", "n_ab", "n_units"), ("n_a", "n_b")
    )
    count_cols = (
        column
        for side in ("a", "b", "ab")
        for column in (f"n_{side}", f"n_units - n_{side} AS n_not_{side}")
    )
    return counts.selectExpr(*PAIR_COLUMNS, *count_cols, "n_units")


def similarities(marginals: DataFrame) -> DataFrame:
    """Return ``(word_a, word_b, n_ab, similarity)`` for both orders of each pair."""
    scored = marginals.select(
        *PAIR_COLUMNS, "n_ab", PAIR_SCORES.similarity().alias("similarity")
    )
    return symmetrize_word_pairs(scored)


def similarity_terms(marginals: DataFrame) -> DataFrame:
    """Return terms ``t1`` to ``t4`` and their sum ``similarity`` for both orders of each pair."""
    terms = marginals.select(
        *PAIR_COLUMNS,
        *PAIR_SCORES.similarity_terms(),
        PAIR_SCORES.similarity().alias("similarity"),
    )
    return symmetrize_word_pairs(terms, ("t2", "t3"))


def mutual_information(marginals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``by`` columns and ``(word_a, word_b, n_ab, mutual_info)`` per unordered pair."""
    return marginals.select(
        *by, *PAIR_COLUMNS, "n_ab", PAIR_SCORES.mutual_info().alias("mutual_info")
    )


def association_measures(marginals: DataFrame) -> DataFrame:
    """Return the standard association measures per unordered pair, one column each."""
    return marginals.select(*PAIR_COLUMNS, "n_ab", *map(PAIR_SCORES.measure, MEASURES))


def score_agreement(marginals: DataFrame, decimals: int = 9) -> DataFrame:
    """Return one row of correlations between similarity and mutual information over all pairs.

    Both scores depend only on a pair's counts, so pairs with equal counts are scored and ranked
    once.
    """
    distinct_marginals = marginals.groupBy(
        F.least("n_a", "n_b").alias("n_a"),
        F.greatest("n_a", "n_b").alias("n_b"),
        "n_ab",
        "n_units",
    ).agg(F.expr("count(*) AS n_pairs"))
    scores = distinct_marginals.filter("n_b < n_units").select(
        fast_round(PAIR_SCORES.similarity(), decimals).alias("similarity"),
        fast_round(PAIR_SCORES.mutual_info(), decimals).alias("mutual_info"),
        "n_pairs",
    )
    score_correlations = correlations(
        scores, "similarity", "mutual_info", weight="n_pairs"
    )
    return score_correlations.withColumnRenamed("n_rows", "n_pairs")


def similarity_percentiles(
    marginals: DataFrame, percents: Sequence[int], accuracy: int = 4000
) -> DataFrame:
    """Approximate percentiles of the defined similarities, to a rank error of ``1 / accuracy``."""
    scores = marginals.filter("greatest(n_a, n_b) < n_units").select(
        PAIR_SCORES.similarity().alias("similarity")
    )
    quantiles = [percent / 100 for percent in percents]
    return (
        scores.agg(
            F.percentile_approx("similarity", quantiles, accuracy).alias("found"),
            F.expr("count(*) AS n_pairs"),
        )
        .selectExpr("posexplode(found) AS (position, value)", "n_pairs")
        .select(
            F.lit(list(percents))[F.col("position")].alias("pct"), "value", "n_pairs"
        )
    )
