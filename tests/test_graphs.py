"""Test graph algorithms on graphs with known results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.building import make_edges_df
from tests.comparing import assert_same_rows, rows
from wordkin.operators.graph.centrality import page_rank
from wordkin.operators.graph.communities import detect_communities
from wordkin.operators.graph.components import connected_components
from wordkin.operators.graph.words import CommunityThresholds
from wordkin.plans import rankings, semantics


def group_nodes_by_label(labels) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in labels.collect():
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def test_connected_components_of_chain_star_and_pair(spark):
    chain = range(200)
    star = range(1000, 1300)
    pair = (-5, 2**62)
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:]), pair]
    actual = connected_components(make_edges_df(spark, [(a, b, 1) for a, b in edges]))
    assert group_nodes_by_label(actual) == set(map(frozenset, (chain, star, pair)))


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (1, 2, 1), (0, 2, 1), (2, 3, 7), (4, 5, 2)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(6, 1 / 6)
    for _ in range(4):
        expected = 0.15 / 6 + 0.85 * weights @ (expected / weights.sum(axis=1))
    actual = [
        centrality
        for _, _, centrality in rows(page_rank(make_edges_df(spark, edges), 4))
    ]
    assert actual == pytest.approx(expected, rel=1e-12)


def test_planted_communities_are_recovered(any_spark):
    rng = random.Random(0)
    groups = [range(0, 30), range(30, 50), range(50, 70), range(70, 85), range(85, 87)]
    intra_edges = [pair for group in groups for pair in combinations(group, 2)]
    inter_edges = {
        (rng.choice(groups[n]), rng.choice(groups[n + 1])) for n in 10 * [0, 1, 2]
    }
    edges = [(*pair, rng.randint(3, 6)) for pair in intra_edges] + [
        (*pair, 2) for pair in inter_edges
    ]
    actual = detect_communities(make_edges_df(any_spark, edges)).select(
        "node", "community"
    )
    assert group_nodes_by_label(actual) == set(map(frozenset, groups))


def test_word_communities_align_with_ground_truth_topics(spark, medium_dir):
    actual = semantics.word_graph_communities(spark, medium_dir).toPandas()
    assert actual.word.is_unique
    assert (
        actual.groupby("community").word.transform("size") == actual.community_size
    ).all()
    assert (actual.theme.str.split().str[0] == actual.community).all()

    keywords = (
        rankings.topic_keywords(spark, medium_dir).toPandas().merge(actual, on="word")
    )
    purity = pd.crosstab(keywords.topic, keywords.community).max().sum() / len(keywords)
    assert len(keywords) > 100
    assert purity > 0.9
    assert keywords.community.nunique() < 30


def test_word_communities_are_independent_of_partitioning(
    spark, shuffling_spark, odd_dir
):
    first, second = (
        semantics.word_graph_communities(s, odd_dir) for s in (spark, shuffling_spark)
    )
    assert_same_rows(first, second)


def test_looser_thresholds_assign_more_words_to_communities(spark, small_dir):
    loose_thresholds = CommunityThresholds(
        min_count=2, min_g_statistic=0, min_lift=1, min_gain=0.1
    )
    default_words, loose_words = (
        {
            row.word
            for row in semantics.word_graph_communities(
                spark, small_dir, thresholds
            ).collect()
        }
        for thresholds in (CommunityThresholds(), loose_thresholds)
    )
    assert default_words < loose_words
