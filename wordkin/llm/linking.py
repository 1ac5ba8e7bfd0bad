"""Connected components for graphs that consist mostly of stars and small cliques."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.graph.components import connected_components
from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics

LINKS_PER_PART = 1_000_000


def relabel(rows: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmatched nodes unchanged."""
    mapping_df = components_df.toDF(column, "_component")
    joined_df = rows.join(mapping_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_component", column)).select(
        rows.columns
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    """Map each node to the minimum node ID reachable through the given edges."""
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "hub": nodes[roots]})


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``links(a, b)``; a component's ID is one of its node IDs.

    Partitions of bounded size are contracted locally, which collapses a star in a single step. Only
    the edges between the roots of different partitions are passed to the general algorithm.
    """
    links, metrics = checkpoint_with_metrics(links, n="count(*)")
    if not metrics["n"]:
        return links.toDF("node", "component")
    partition_id = F.pmod(F.xxhash64("a", "b"), metrics["n"] // LINKS_PER_PART + 1)
    partitions = links.withColumn("part", partition_id).groupBy("part")
    contracted_df = checkpoint(
        partitions.applyInArrow(_contract_edges, "node long, hub long")
    )
    roots_df = contracted_df.groupBy("node").agg(F.min("hub").alias("component"))
    edges_df, metrics = checkpoint_with_metrics(
        contracted_df.join(roots_df, "node")
        .filter("hub != component")
        .selectExpr("stack(2, hub, component, component, hub) AS (src, dst)")
        .distinct(),
        n="count(*)",
    )
    if not metrics["n"]:
        return roots_df
    components_df = checkpoint(connected_components(edges_df))
    labels_df = components_df.groupBy("component").agg(F.min("node"))
    return checkpoint(
        relabel(roots_df, "component", relabel(components_df, "component", labels_df))
    )
