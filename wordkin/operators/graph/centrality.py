"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run ``iterations`` PageRank steps from uniform ranks; return ``(node, strength, centrality)``.

    A node's strength is the sum of its edge weights. ``edges`` is read in every iteration, so it
    should be checkpointed.
    """
    node_aggs = F.expr("sum(weight) AS strength"), F.expr("count(*) AS degree")
    node = F.col("src").alias("node")
    nodes = Lookup.of(edges.groupBy(node).agg(*node_aggs), load="degree")
    uniform_rank = 1 / max(nodes.n_rows, 1)
    new_rank = F.lit((1 - damping) * uniform_rank) + damping * F.expr(
        "sum(weight * share)"
    )

    ranks = nodes.select("node", "strength", F.lit(uniform_rank).alias("centrality"))
    for _ in range(iterations):
        shares = ranks.select("node AS dst", "centrality / strength AS share")
        contribs = shares.join_stored(edges, "dst")
        ranks = Lookup.of(
            contribs.groupBy(node).agg(new_rank.alias("centrality"), *node_aggs),
            "degree",
        )
    return ranks.table.select("node", "strength", "centrality")
