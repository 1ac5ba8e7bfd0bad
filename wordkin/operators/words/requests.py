"""Exact counts and scores for requested word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions.scores import PAIR_SCORES
from wordkin.operators.lookup import Lookup
from wordkin.operators.words.index import PAIR_IDS, CheckpointedUnits, WordIndex
from wordkin.runtime.scratch import checkpoint

UNKNOWN_ID = -1


def _resolve_word_ids(requests: DataFrame, word_lookup: Lookup) -> DataFrame:
    """Add both words' counts and ids to each request, with the ids in index order."""
    for side in "ab":
        key = f"word_{side}"
        columns = (
            f"coalesce(n_word, 0) AS n_{side}",
            f"coalesce(word_id, {UNKNOWN_ID}) AS _{side}",
        )
        requests = word_lookup.select(f"word AS {key}", *columns).join(
            requests, key, match_nulls=[key]
        )
    return requests.selectExpr("*", "least(_a, _b) AS id_a", "greatest(_a, _b) AS id_b")


def score_requested_pairs(word_sets: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_ab`` and ``similarity`` to each ``(word_a, word_b)`` request.

    Only requested words are paired, and only requested pairs are counted, after deduplication.
    Null and unknown words have a count of 0, as does a word paired with itself.
    """
    requested_words = checkpoint(
        requests.selectExpr("explode(array(word_a, word_b)) AS word")
        .groupBy("word")
        .agg(F.expr("count(*) AS n_requests"))
    )
    index = WordIndex(
        CheckpointedUnits.of(word_sets.select("words")), only=requested_words
    )
    word_lookup = Lookup.of(
        index.vocabulary.join(requested_words, "word", "left"), load="n_requests"
    )
    resolved = _resolve_word_ids(requests, word_lookup)

    requested_pairs = Lookup.of(
        resolved.groupBy(*PAIR_IDS).agg(
            F.expr("count(*) AS n_requests"),
            F.expr("min(least(n_a, n_b)) AS most_units"),
        ),
        load="most_units",
    )
    counts = index.pair_counts_among(requested_pairs.select(*PAIR_IDS))
    count_lookup = Lookup.of(
        requested_pairs.table.join(counts, list(PAIR_IDS), "left"), load="n_requests"
    )
    return (
        count_lookup.select(*PAIR_IDS, "coalesce(n_ab, 0) AS n_ab")
        .join(resolved, PAIR_IDS)
        .withColumn("n_units", F.lit(index.units.n_units))
        .withColumn("similarity", PAIR_SCORES.similarity())
        .select(*requests.columns, "n_a", "n_b", "n_ab", "similarity")
    )
