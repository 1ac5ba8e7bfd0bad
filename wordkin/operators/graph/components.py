"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

Each step hashes the node ids and relabels every node with the minimum hash among itself and its
neighbors. This removes a constant fraction of the nodes on average, so even long paths converge in
a logarithmic number of steps, and the edge table never grows.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup
from wordkin.runtime.scratch import checkpoint_with_metrics

log = logging.getLogger(__name__)


def merge_nodes(edges: DataFrame, merges: Lookup) -> DataFrame:
    """Relabel both endpoints of every edge using a ``(node, group)`` mapping."""
    for endpoint in ("src", "dst"):
        edges = merges.select(f"node AS {endpoint}", f"group AS new_{endpoint}").join(
            edges, endpoint
        )
    return edges.drop("src", "dst").withColumnsRenamed(
        {"new_src": "src", "new_dst": "dst"}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge. Component ids are arbitrary.

    ``edges`` is read several times, so it should be cheap to recompute or checkpointed.
    """
    labels = edges.selectExpr("src AS node", "src AS component").distinct()
    remaining = edges.select("src", "dst")
    for step in count():
        # For a fixed first argument, xxhash64 is a bijection on bigints, so labels never collide.
        min_labels = remaining.groupBy(F.col("src").alias("node")).agg(
            F.expr(
                f"min(least(xxhash64({step}, src), xxhash64({step}, dst))) AS group"
            ),
            F.expr("count(*) AS degree"),
        )
        merges = Lookup.of(min_labels, load="degree")
        labels = (
            merges.select("node AS component", "group")
            .join(labels, "component", "left")
            .selectExpr(
                "node", f"coalesce(group, xxhash64({step}, component)) AS component"
            )
        )
        contracted_edges = (
            merge_nodes(remaining, merges).filter("src != dst").distinct()
        )
        remaining, metrics = checkpoint_with_metrics(
            contracted_edges, n_edges="count(*)"
        )
        log.info("%d edges remain after step %d", metrics["n_edges"], step + 1)
        if not metrics["n_edges"]:
            return labels
