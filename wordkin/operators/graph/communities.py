"""Community detection based on the Louvain method (Blondel et al., 2008).

At each level, all nodes merge in parallel with the neighbor that gives the largest modularity gain,
and each group is contracted into one node of a coarser graph. Once the gain becomes too small, a
final refinement pass over the original graph reassigns nodes that were misplaced by early merges.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.graph.components import merge_nodes
from wordkin.operators.lookup import Lookup
from wordkin.runtime.scratch import checkpoint

log = logging.getLogger(__name__)


def _node_strengths(edges: DataFrame) -> Lookup:
    """Return ``(node, strength)``, with total strength and singleton-partition modularity as metrics."""
    nodes = edges.groupBy(F.col("src").alias("node")).agg(
        F.expr("sum(weight) AS strength"),
        F.expr("sum(if(src = dst, weight, 0)) AS inside"),
        F.expr("count(*) AS degree"),
    )
    modularity = (
        "sum(inside) / sum(strength) - sum(pow(strength, 2)) / pow(sum(strength), 2)"
    )
    return Lookup.of(
        nodes,
        load="degree",
        total="coalesce(sum(strength), 1)",
        modularity=f"coalesce({modularity}, 0D)",
    )


def _best_moves(edges: DataFrame, members: Lookup, total: int) -> DataFrame:
    """Find each node's best ``target`` community and that community's ``target_volume``.

    ``members`` is ``(node, strength, community, volume)``, where ``volume`` is the sum of node
    strengths in the community.
    """
    targets = members.select(
        "node AS dst", "community AS target", "volume AS target_volume"
    )
    current_communities = members.table.selectExpr("node", "community", "volume", "0")
    links = (
        targets.join(edges.filter("src != dst"), "dst")
        .selectExpr("src AS node", "target", "target_volume", "weight")
        .union(current_communities)
        .groupBy("node", "target", "target_volume")
        .agg(F.expr("sum(weight) AS link"))
    )
    volume_without_node = "(target_volume - if(target = community, strength, 0))"
    sort_key = f"link - strength / {total} * {volume_without_node}, target = community, target, target_volume"
    return (
        members.join(links, "node")
        .groupBy("node", "strength")
        .agg(F.expr(f"max(struct({sort_key})) AS best"), F.expr("count(*) AS degree"))
        .select("node", "strength", "degree", "best.target", "best.target_volume")
    )


def _find_merges(edges: DataFrame, nodes: Lookup) -> Lookup:
    """Return ``(node, group)`` for one level. Only the lower-strength node moves, to avoid swaps."""
    singletons = nodes.select(
        "node", "strength", "node AS community", "strength AS volume"
    )
    group_sql = "if(array(target_volume, target) > array(strength, node), target, node) AS group"
    moves = _best_moves(edges, singletons, nodes.measures["total"])
    return Lookup.of(moves.selectExpr("node", group_sql, "degree"), "degree").select(
        "node", "group"
    )


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return ``(node, community, strength)`` for a graph with positive integer weights.

    Integer sums are order-independent, so the result is deterministic. ``edges`` is read several
    times, so it should be checkpointed. Merging stops after the first level that increases
    modularity by at most ``min_gain``.
    """
    graph, nodes = edges, _node_strengths(edges)
    labels = nodes.table.selectExpr("node", "strength", "degree", "node AS community")
    gain = math.inf
    while gain > max(min_gain, 0):
        merges = _find_merges(graph, nodes)
        merged = merge_nodes(graph, merges).groupBy("src", "dst")
        graph = checkpoint(merged.agg(F.expr("sum(weight) AS weight")))
        coarse_nodes = _node_strengths(graph)
        gain = coarse_nodes.measures["modularity"] - nodes.measures["modularity"]
        log.info(
            "merging into %d communities gains %.4f in modularity",
            coarse_nodes.n_rows,
            gain,
        )
        if gain > 0:
            nodes = coarse_nodes
            relabeled = merges.select("node AS community", "group").join(
                labels, "community"
            )
            labels = relabeled.selectExpr(
                "node", "strength", "degree", "group AS community"
            )

    volumes = nodes.select("node AS community", "strength AS volume")
    members = Lookup.of(volumes.join(labels, "community"), load="degree")
    moves = _best_moves(edges, members, nodes.measures["total"])
    return moves.selectExpr("node", "target AS community", "strength")
