"""Exact nearest neighbor search by cosine similarity for sparse vectors with positive weights.

A self-join on the feature would shuffle a row for every pair of items that share a feature.
Instead, the matrix is multiplied by its transpose in blocks, and tasks emit only their top pairs:

1. Identical vectors are deduplicated, so each is searched for once.
2. Each vector is compared with the *champion lists* of its top features, the few vectors with the
   highest weights for them. This gives a lower bound (``floor``) on its neighbors' similarity.
3. Vectors are partitioned into *shards* of bounded size, and each shard pair is compared in a task.
   Common features use dense matrix multiplication; the rest use sparse multiplication.

Shuffle size depends on the number of entries and shards, not on how similar the vectors are.
Compute cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wordkin.operators.arrays import split_by_cost
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import top_k_per_group
from wordkin.operators.semantics.matrix import UnitVectors
from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics
from wordkin.runtime.session import get_task_slots, estimate_task_count

# Shard capacity. Each vector costs 1, plus 1 for every ENTRIES_PER_PLACE entries.
PLACES_PER_SHARD = 16_384
ENTRIES_PER_PLACE = 128
N_PLACES = f"1 + n_entries DIV {ENTRIES_PER_PLACE}"
MEETINGS_PER_TASK = 2

# Lower bounds use this many top features per vector and this many champions per requested neighbor.
SEED_FEATURES = 8
CHAMPIONS_PER_NEIGHBOR = 2

# A feature is dense if at least this fraction of pairs share it, subject to the matrix size limit.
DENSE_SHARE = 1 / 256
MAX_DENSE_CELLS = 8_000_000

# Approximate number of cosines and sparse products that a task holds in memory at once.
CELLS_PER_BLOCK = 2_000_000

# Compare cosines at nine decimal places so that summation order cannot affect tie-breaking.
PRECISION = 1e9
# Relax lower bounds by more than that rounding error.
FLOOR_SLACK = 1e-7

MATCHES = "slot bigint, match bigint, cosine double"


def _similarity_order(name: str) -> list[Column | str]:
    return [F.rint(F.col("cosine") * PRECISION).desc(), name]


def _cosine_lower_bounds(members: DataFrame, k: int) -> DataFrame:
    """Return ``(slot, floor, wanted)``: a lower bound on each vector's top ``k`` cosines.

    Weights are positive, so a dot product over a subset of features never exceeds the cosine.
    """

    def top_by_weight(group_col: str, n: int) -> DataFrame:
        return top_k_per_group(
            members, [group_col], [F.desc("weight"), "slot", "feature"], n
        )

    champions = top_by_weight("feature", CHAMPIONS_PER_NEIGHBOR * k)
    candidates = checkpoint(
        champions.selectExpr("feature", "slot AS match", "weight AS offered")
    )
    partial_scores = (
        top_by_weight("slot", SEED_FEATURES)
        .join(candidates, "feature")
        .groupBy("slot", "match")
        .agg(F.expr("sum(weight * offered) AS at_least"))
    )
    bound_sql = (
        f"greatest(if(count(*) = {k}, min(at_least), 0) - {FLOOR_SLACK}, 0) AS floor"
    )
    top_scores = top_k_per_group(partial_scores, ["slot"], [F.desc("at_least")], k)
    return (
        top_scores.groupBy("slot").agg(F.expr(bound_sql)).withColumn("wanted", F.lit(k))
    )


def _to_coo(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert vectors to COO arrays of row indices, features and weights, in row order."""
    features, weights = (
        vectors[name].combine_chunks() for name in ("features", "weights")
    )
    rows = features.value_parent_indices()
    return rows.to_numpy(), features.flatten().to_numpy(), weights.flatten().to_numpy()


def _iter_cosine_blocks(
    visitors: pa.Table, hosts: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield blocks of queries (``visitors``) with their cosines to all targets (``hosts``)."""
    rows, features, weights = _to_coo(visitors)
    target_rows, target_features, target_weights = _to_coo(hosts)
    all_features = np.union1d(features, target_features)
    features = np.searchsorted(all_features, features)
    target_features = np.searchsorted(all_features, target_features)
    target_counts = np.bincount(target_features, minlength=len(all_features))

    pair_counts = target_counts * np.bincount(features, minlength=len(all_features))
    dense_features = np.argsort(-pair_counts)[: MAX_DENSE_CELLS // len(hosts)]
    dense_features = dense_features[
        pair_counts[dense_features] >= DENSE_SHARE * len(visitors) * len(hosts)
    ]
    # Map all sparse features to one extra column, which is then dropped.
    columns = np.full(len(all_features), len(dense_features))
    columns[dense_features] = np.arange(len(dense_features))

    def to_dense(
        n: int, row: np.ndarray, feature: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((n, len(dense_features) + 1))
        matrix[row, columns[feature]] = weight
        return matrix[:, :-1]

    dense_targets = to_dense(len(hosts), target_rows, target_features, target_weights).T
    order = np.argsort(target_features, kind="stable")
    target_rows = target_rows[order]
    target_weights = target_weights[order]
    ends = target_counts.cumsum()
    target_counts[dense_features] = 0

    costs = (
        np.bincount(rows, target_counts[features]).astype(np.int64)
        + len(hosts)
        + len(dense_features)
    )
    for block in split_by_cost(costs, CELLS_PER_BLOCK):
        span = slice(*np.searchsorted(rows, [block.start, block.stop]))
        row, feature, weight = rows[span] - block.start, features[span], weights[span]
        cosines = (
            to_dense(block.stop - block.start, row, feature, weight) @ dense_targets
        )
        n = target_counts[feature]
        match_idx = np.arange(n.sum()) + np.repeat(ends[feature] - n.cumsum(), n)
        cells = np.repeat(row * len(hosts), n) + target_rows[match_idx]
        sparse_dots = np.bincount(
            cells, np.repeat(weight, n) * target_weights[match_idx], cosines.size
        )
        yield block, cosines + sparse_dots.reshape(cosines.shape)


def _search_top_k(visitors: pa.Table, hosts: pa.Table) -> pa.Table:
    """Return each query's top ``wanted`` matches in ``hosts`` that meet its lower bound."""
    hosts = hosts.sort_by("slot")
    target_slots = hosts["slot"].to_numpy()
    slots, lower_bounds, limits = (
        visitors[name].to_numpy() for name in ("slot", "floor", "wanted")
    )
    results = [
        pa.table(
            {"slot": slots[:0], "match": target_slots[:0], "cosine": lower_bounds[:0]}
        )
    ]
    for block, cosines in (
        _iter_cosine_blocks(visitors, hosts) if len(visitors) and len(hosts) else ()
    ):
        kth = -min(limits.max(), len(hosts))
        thresholds = np.maximum(
            lower_bounds[block], np.partition(cosines, kth)[:, kth] - FLOOR_SLACK
        )
        query_idx, target_idx = np.nonzero(
            (cosines >= thresholds[:, None]) & (cosines > 0)
        )
        scores = cosines[query_idx, target_idx]
        order = np.lexsort((target_idx, -np.rint(scores * PRECISION), query_idx))
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        pairs = {
            "slot": slots[block][query_idx],
            "match": target_slots[target_idx],
            "cosine": scores,
        }
        results.append(pa.table(pairs).take(order[ranks < limits[block][query_idx]]))
    return pa.concat_tables(results)


def candidate_pairs(members: DataFrame, floors: DataFrame) -> DataFrame:
    """Return ``(slot, match, cosine)``: each vector's top matches per shard meeting its bound."""
    vector = F.expr("sort_array(collect_list(struct(feature, weight))) AS vector")
    array_exprs = "vector.feature AS features", "vector.weight AS weights"
    assembled = (
        members.groupBy("slot", "shard")
        .agg(vector)
        .selectExpr("slot", "shard", *array_exprs)
    )
    vectors, metrics = checkpoint_with_metrics(
        assembled.join(floors, "slot"), n_shards="coalesce(max(shard), 0) + 1"
    )
    n_tasks = estimate_task_count(
        members.sparkSession, metrics["n_shards"] ** 2, MEETINGS_PER_TASK
    )

    def group_by_shard_pair(shard_col: str, other_col: str) -> GroupedData:
        replicate_sql = (
            f"explode(sequence(0, {metrics['n_shards'] - 1})) AS {other_col}"
        )
        replicated = vectors.selectExpr("*", f"shard AS {shard_col}", replicate_sql)
        keys = "source", "target"
        return (
            replicated.toDF(*replicated.columns)
            .repartition(n_tasks, *keys)
            .groupBy(*keys)
        )

    queries = group_by_shard_pair("source", "target")
    targets = group_by_shard_pair("target", "source")
    return queries.cogroup(targets).applyInArrow(_search_top_k, MATCHES)


def _with_fingerprints(vectors: UnitVectors) -> DataFrame:
    """Add each item's top feature and a fingerprint (``shape``) shared by identical vectors."""
    hashes = (f"hex(bit_xor(xxhash64({salt}, feature, weight)))" for salt in (0, 1))
    fingerprints = vectors.entries.groupBy("item").agg(
        F.expr(f"concat_ws(':', {', '.join(hashes)}) AS shape"),
        F.expr("max_by(feature, weight) AS peak_feature"),
        F.expr("max(weight) AS peak"),
    )
    return vectors.items.join(fingerprints, "item")


def _assign_shards(distinct_vectors: DataFrame, n_shards: int) -> Lookup:
    """Assign each vector a ``shard`` and a ``slot`` id ordered by name within that shard."""
    # Range partitioning balances row counts, so replicate long vectors to weight them by size.
    replicated = distinct_vectors.selectExpr(
        "*", f"explode(sequence(1, {N_PLACES})) AS place"
    )
    sharded = (
        replicated.repartitionByRange(n_shards, "peak_feature", "peak", "name")
        .sortWithinPartitions("name")
        .selectExpr(
            "*",
            "spark_partition_id() AS shard",
            "monotonically_increasing_id() AS slot",
        )
    )
    return Lookup.of(sharded.filter("place = 1"), load="n_entries")


def nearest_neighbors(
    vectors: UnitVectors, name: str, k: int, shard_size: int = PLACES_PER_SHARD
) -> DataFrame:
    """Return ``(name, neighbor, rank, cosine)`` for each item's ``k`` most similar other items.

    ``name`` is a unique column of ``vectors.items`` and is also used to break ties.
    """
    items = checkpoint(_with_fingerprints(vectors).withColumnRenamed(name, "name"))
    # An item may match itself, so keep k + 1 candidates until self-matches are removed.
    representatives = Lookup.of(
        top_k_per_group(items, ["shape"], ["name"], k + 1),
        n_places=f"coalesce(sum(if(rank = 1, {N_PLACES}, 0)), 0)",
    )
    min_shards = math.sqrt(MEETINGS_PER_TASK * get_task_slots(items.sparkSession))
    n_shards = math.ceil(
        max(min_shards, representatives.measures["n_places"] / shard_size)
    )
    slots = _assign_shards(representatives.table.filter("rank = 1"), n_shards)
    sharded_entries = slots.select("item", "shard", "slot").join(
        vectors.entries, "item"
    )
    members = checkpoint(sharded_entries.drop("item"))
    candidates = candidate_pairs(members, _cosine_lower_bounds(members, k + 1))

    matched_vectors = slots.select("slot AS match", "shape", "name").join(
        candidates, "match"
    )
    top_vectors = top_k_per_group(
        matched_vectors, ["slot"], _similarity_order("name"), k + 1
    )
    matched_items = representatives.select("shape", "name AS neighbor").join(
        top_vectors, "shape"
    )
    top_items = top_k_per_group(
        matched_items, ["slot"], _similarity_order("neighbor"), k + 1
    )

    item_counts = items.groupBy("shape").agg(F.expr("count(*) AS n_items"))
    neighbors = slots.select("slot", "shape").join(
        top_items.select("slot", "neighbor", "cosine"), "slot"
    )
    item_pairs = Lookup.of(neighbors.join(item_counts, "shape"), "n_items").join(
        items, "shape"
    )
    ranked = top_k_per_group(
        item_pairs.filter("neighbor != name"),
        ["name"],
        _similarity_order("neighbor"),
        k,
    )
    return ranked.select(F.col("name").alias(name), "neighbor", "rank", "cosine")
