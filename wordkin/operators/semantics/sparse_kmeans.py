"""K-means on sparse unit vectors.

Each center has a coordinate for every word, so centers are stored in a table with one row per feature
and one array element per cluster. Each iteration runs two joins, each followed by a sum aggregation.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.vectors import array_sql, array_per_dimension
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import top_k_per_group
from wordkin.operators.semantics.matrix import UnitVectors, multiply

log = logging.getLogger(__name__)

# Compare distances at nine decimal places so that summation order cannot affect tie-breaking.
PRECISION = 1e9
MAX_ITERATIONS = 100


def _double_array_sql(values: Iterable[float]) -> str:
    literals = ", ".join(f"{float(value)!r}D" for value in values)
    return f"array({literals})"


def _relabel(items: list[int], cluster_ids: Iterable[int], default_sql: str) -> Column:
    """Build a ``cluster_id`` expression that maps a small list of items to the given clusters."""
    cases = " ".join(f"WHEN {item}L THEN {j}L" for item, j in zip(items, cluster_ids))
    return F.expr(f"CASE item {cases} ELSE {default_sql} END" if items else default_sql)


def _checkpoint_labels(labels: DataFrame, k: int, **metrics: str) -> Lookup:
    """Checkpoint ``(item, copies, cluster_id)`` and record the cluster ``sizes`` as a metric."""
    sizes_sql = array_sql("coalesce(sum(if(cluster_id = {dim}, copies, 0)), 0)", k)
    return Lookup.of(labels, load="n_entries", sizes=sizes_sql, **metrics)


def _init_labels(items: DataFrame, k: int, seed_order: Column) -> Lookup:
    """Seed one cluster from each of the first ``k`` items, or from all items if there are fewer."""
    seeds = [
        row.item
        for row in items.orderBy(seed_order, "item").limit(k).select("item").collect()
    ]
    cluster_id = _relabel(seeds, range(k), "bigint(NULL)").alias("cluster_id")
    return _checkpoint_labels(
        items.select("item", "copies", "n_entries", cluster_id), max(len(seeds), 1)
    )


@dataclass(frozen=True)
class _Centers:
    """Cluster centers, stored as per-feature weight sums and the cluster sizes to divide by."""

    sums: Lookup
    sizes: list[int]

    @classmethod
    def of(
        cls, entries: DataFrame, labels: Lookup, previous: _Centers | None = None
    ) -> _Centers:
        """Compute the cluster means. An empty cluster keeps its ``previous`` center."""
        sizes = labels.measures["sizes"]
        k = len(sizes)
        labeled_entries = labels.select("item", "copies", "cluster_id").join(
            entries, "item"
        )
        sums = labeled_entries.groupBy("feature").agg(
            array_per_dimension(
                "sum(if(cluster_id = {dim}, copies * weight, 0D))", k
            ).alias("vector"),
            F.expr("count(*) AS n_entries"),
        )
        if previous is not None and not all(sizes):
            sum_exprs = (
                f"{'vector' if size else 'old'}[{j}]" for j, size in enumerate(sizes)
            )
            sums = previous.sums.select("feature", "vector AS old").join(
                sums, "feature"
            )
            sums = sums.selectExpr(
                "feature", f"array({', '.join(sum_exprs)}) AS vector", "n_entries"
            )
            sizes = [size or old_size for size, old_size in zip(sizes, previous.sizes)]
        sq_norms_sql = array_sql("coalesce(sum(vector[{dim}] * vector[{dim}]), 0D)", k)
        return cls(
            Lookup.of(sums, "n_entries", squares=sq_norms_sql),
            [size or 1 for size in sizes],
        )

    def assign(self, entries: DataFrame, labels: Lookup) -> DataFrame:
        """Assign each item its nearest ``cluster_id``. ``sq_dist`` is measured to ``old_id``."""
        cluster_stats = zip(self.sums.measures["squares"], self.sizes)
        offsets = _double_array_sql(
            1 + sq_norm / size**2 for sq_norm, size in cluster_stats
        )
        scales = _double_array_sql(2 / size for size in self.sizes)
        distances_sql = (
            f"transform(vector, (dot, j) -> {offsets}[j] - {scales}[j] * dot)"
        )

        dot_products = multiply(
            entries, self.sums.select("feature", "vector"), len(self.sizes)
        )
        return (
            labels.select("item", "copies", "cluster_id AS old_id")
            .join(
                dot_products.withColumn("distances", F.expr(distances_sql)).drop(
                    "vector"
                ),
                "item",
            )
            .withColumn(
                "rounded", F.expr(f"transform(distances, d -> rint(d * {PRECISION}D))")
            )
            .selectExpr(
                "item",
                "copies",
                "n_entries",
                "array_position(rounded, array_min(rounded)) - 1 AS cluster_id",
                "old_id",
                "greatest(distances[int(old_id)], 0D) AS sq_dist",
                "rounded[int(old_id)] > array_min(rounded) AS misplaced",
            )
        )


def cluster_fixed_iterations(
    vectors: UnitVectors, k: int, seed_order: Column, iterations: int
) -> DataFrame:
    """Return ``(item, cluster_id)`` for the nearest center after ``iterations`` center updates.

    Centers are initialized from the first ``k`` items by ``seed_order``.
    """
    labels = _init_labels(
        vectors.items.table.withColumn("copies", F.lit(1)), k, seed_order
    )
    centers = _Centers.of(vectors.entries, labels)
    for _ in range(iterations):
        labels = _checkpoint_labels(
            centers.assign(vectors.entries, labels), len(centers.sizes)
        )
        centers = _Centers.of(vectors.entries, labels, centers)
    return centers.assign(vectors.entries, labels).select("item", "cluster_id")


def _fill_empty_clusters(labels: Lookup) -> Lookup:
    """Reseed empty clusters with the highest ``sq_dist`` items, without emptying other clusters."""
    sizes = labels.measures["sizes"]
    empty_ids = [j for j, size in enumerate(sizes) if not size]
    if not empty_ids:
        return labels
    closest_items = top_k_per_group(
        labels.table, ["cluster_id"], ["sq_dist", "item"], 1
    )
    candidates = labels.table.join(closest_items.select("item"), "item", "left_anti")
    seeds = [
        row.item
        for row in candidates.orderBy(F.desc("sq_dist"), "item").take(len(empty_ids))
    ]
    relabeled = labels.table.withColumn(
        "cluster_id", _relabel(seeds, empty_ids, "cluster_id")
    )
    return _checkpoint_labels(relabeled, len(sizes))


def cluster_until_converged(
    vectors: UnitVectors, k: int, seed_order: Column, max_misplaced: float
) -> DataFrame:
    """Return ``(item, cluster_id, sq_dist)``, with the squared distance to the cluster mean.

    Items are weighted by ``copies``. Iteration stops once the weighted fraction of items closer to
    another cluster's mean is at most ``max_misplaced``. No cluster is left empty.
    """
    labels = _init_labels(vectors.items.table, k, seed_order)
    for _ in range(MAX_ITERATIONS):
        centers = _Centers.of(vectors.entries, labels)
        assigned = _checkpoint_labels(
            centers.assign(vectors.entries, labels),
            len(centers.sizes),
            share="coalesce(sum(if(misplaced, copies, 0)) / sum(copies), 0D)",
            n_unplaced="count_if(old_id IS NULL)",
        )
        log.info("%.1f%% of the items are misplaced", 100 * assigned.measures["share"])
        if (
            assigned.measures["share"] <= max_misplaced
            and not assigned.measures["n_unplaced"]
        ):
            return assigned.table.selectExpr("item", "old_id AS cluster_id", "sq_dist")
        labels = _fill_empty_clusters(assigned)
    raise RuntimeError(
        f"k-means did not become stable within {MAX_ITERATIONS} iterations"
    )
