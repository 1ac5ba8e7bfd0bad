"""Connected components, centrality and communities of word co-occurrence graphs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions.scores import PAIR_SCORES
from wordkin.operators.graph.centrality import page_rank
from wordkin.operators.graph.communities import detect_communities
from wordkin.operators.graph.components import connected_components
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import top_k_per_group
from wordkin.operators.words.index import WordIndex
from wordkin.operators.words.pairing import symmetrize
from wordkin.runtime.scratch import checkpoint, checkpoint_by_key

WEIGHT_SCALE = 1000
WORDS_PER_COMMUNITY = 5


@dataclass(frozen=True)
class CommunityThresholds:
    """Thresholds for edge filtering and for stopping community detection.

    To form an edge, a word pair must co-occur in at least ``min_count`` units and reach
    ``min_g_statistic`` in a G-test; the default is the 0.1% significance level. Its lift must also
    be at least ``min_lift``, since even very weak associations are significant in a large corpus.
    Words with no edges have no community. Merging continues only while each level increases
    modularity by more than ``min_gain``.
    """

    min_count: int = 5
    min_g_statistic: float = 10.83
    min_lift: float = 2.0
    min_gain: float = 0.01


def _build_edges(pairs: DataFrame, *columns: str) -> DataFrame:
    """Convert id pairs to a checkpointed table of edges in both directions."""
    directed_edges = pairs.selectExpr("id_a AS src", "id_b AS dst", *columns)
    return checkpoint_by_key(symmetrize(directed_edges, ("src", "dst")), "src")


def _with_words(index: WordIndex, nodes: DataFrame, node: str = "word_id") -> DataFrame:
    return index.vocabulary.select(f"{node} AS node", "word").join(nodes, "node")


def word_components(index: WordIndex, min_jaccard: Fraction) -> DataFrame:
    """Group words into connected components (families), each named by its first word in sort order.

    Two words share an edge if the sets of units containing them have a Jaccard similarity of at
    least ``min_jaccard``. This rules out pairs with very different frequencies.
    """
    is_similar = f"{min_jaccard.denominator} * n_ab >= {min_jaccard.numerator} * (n_a + n_b - n_ab)"
    candidates = index.pair_counts_of_peers(max_ratio=1 / min_jaccard)
    edges = _build_edges(index.marginals(candidates).filter(is_similar))
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.expr("count(*) AS n_links")
    )
    members = checkpoint(
        _with_words(index, connected_components(edges).join(degrees, "node"))
    )
    components = members.groupBy("component").agg(
        F.expr("min(word) AS family"), F.expr("count(*) AS family_size")
    )
    return (
        Lookup.of(components, load="family_size")
        .join(members, "component")
        .select("word", "family", "family_size", "n_links")
    )


def word_centrality(index: WordIndex, iterations: int) -> DataFrame:
    """Compute each word's PageRank, with edges weighted by co-occurrence count."""
    ranks = page_rank(_build_edges(index.pair_counts(), "n_ab AS weight"), iterations)
    return _with_words(index, ranks).select("word", "strength", "centrality")


def _association_edges(index: WordIndex, thresholds: CommunityThresholds) -> DataFrame:
    """Build edges between associated words, weighted by normalized pointwise mutual information.

    Nodes use word hashes rather than word ids, so tie-breaking is deterministic across runs.
    """
    associated = index.marginals().filter(
        PAIR_SCORES.above_chance()
        & (PAIR_SCORES.measure("pmi") >= math.log(thresholds.min_lift))
        & (
            2 * F.col("n_units") * PAIR_SCORES.mutual_info()
            >= thresholds.min_g_statistic
        )
    )
    weight = F.ceil(WEIGHT_SCALE * PAIR_SCORES.measure("npmi"))
    hashes = {f"id_{side}": F.xxhash64(f"word_{side}") for side in "ab"}
    return _build_edges(associated.withColumns({**hashes, "weight": weight}), "weight")


def word_communities(
    word_sets: DataFrame, thresholds: CommunityThresholds = CommunityThresholds()
) -> DataFrame:
    """Detect densely connected communities in the word association graph.

    ``strength`` is the sum of a word's edge weights. Each ``community`` is named after its
    highest-strength word, and its ``theme`` lists the top words by strength.
    """
    index = WordIndex.of(word_sets, min_count=thresholds.min_count)
    communities = detect_communities(
        _association_edges(index, thresholds), thresholds.min_gain
    )
    members = checkpoint(_with_words(index, communities, node="xxhash64(word)"))
    top_words = top_k_per_group(
        members, ["community"], [F.desc("strength"), "word"], WORDS_PER_COMMUNITY
    )
    themes = top_words.groupBy("community").agg(
        F.expr("sort_array(collect_list(struct(rank, word))).word AS words")
    )
    sizes = members.groupBy("community").agg(F.expr("count(*) AS community_size"))
    summaries = themes.join(sizes, "community").selectExpr(
        "community",
        "words[0] AS name",
        "array_join(words, ' ') AS theme",
        "community_size",
    )
    return (
        Lookup.of(summaries, load="community_size")
        .join(members, "community")
        .selectExpr(
            "word",
            "name AS community",
            "theme",
            "community_size",
            f"strength / {WEIGHT_SCALE} AS strength",
        )
    )
