"""A multi-index Hamming join of MinHash signatures (Norouzi, Punjani and Fleet, 2012).

By the pigeonhole principle, signatures within :data:`~wordkin.llm.minhash.HAMMING_RADIUS` share a
bucket. Buckets are never expanded into all their pairs. :meth:`HammingIndex.leader_pairs` first
pairs nodes with their bucket's leader, which connects most of a large cluster.
:meth:`HammingIndex.crossing_pairs` then returns every pair within the radius that could still
connect two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm import exchange, minhash
from wordkin.llm.batches import (
    flatten_lists,
    list_lengths,
    lengths_to_segment_ids,
    split_by_budget,
    lengths_to_positions,
    splitmix64,
    to_list_array,
)
from wordkin.llm.minhash import SIGNATURE_LENGTH, SKETCH_SCHEMA, Sketches
from wordkin.operators.lookup import Lookup
from wordkin.runtime.scratch import checkpoint_with_metrics
from wordkin.runtime.session import get_task_slots

SKETCH = ("n_shingles", "signature", "parity")
# A bucket's size, its leader (minimum node ID), and the sum of the hashes of its other nodes.
SUMMARY = ("sizes", "leaders", "others")
SUMMARY_SCHEMA = ", ".join(
    [
        "block long",
        "shard long",
        *(f"{name} array<long>" for name in ("keys", *SUMMARY)),
    ]
)
BUCKETS_SCHEMA = (
    "buckets array<struct<bucket: long, place: long, size: long, leader: long>>"
)
PAIR_SCHEMA = "a long, b long"

NODES_PER_BLOCK = 4096
MEMBERS_PER_SHARD = 100_000
PAIRS_AT_ONCE = 100_000
# Smaller buckets have too few pairs to benefit from the leader pass.
MIN_LED_SIZE = 5
# Larger buckets are compared in partitions of about half this size.
MAX_TILE_SIZE = 4096


def _merge(
    keys: np.ndarray, sizes: np.ndarray, leaders: np.ndarray, hash_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the distinct keys, the inverse indices, and the bucket summaries merged by key."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    merged = {name: np.zeros(len(distinct_keys), np.int64) for name in SUMMARY}
    merged["leaders"][inverse] = leaders
    np.minimum.at(merged["leaders"], inverse, leaders)
    np.add.at(merged["sizes"], inverse, sizes)
    np.add.at(merged["others"], inverse, _hash_members(leaders, hash_sums))
    merged["others"] -= _hash_members(merged["leaders"], 0)
    return distinct_keys, inverse, merged


def _hash_members(leaders: np.ndarray, hash_sums: np.ndarray | int) -> np.ndarray:
    return splitmix64(leaders).view(np.int64) + hash_sums


def _get_index_keys(nodes: pa.Table) -> np.ndarray:
    return minhash.index_keys(
        minhash.to_matrix(nodes["signature"], SIGNATURE_LENGTH)
    ).ravel()


def _summarize_block(nodes: pa.Table, n_shards: int) -> pa.Table:
    members = np.repeat(nodes["node"].to_numpy(), SIGNATURE_LENGTH)
    keys, _, summary = _merge(
        _get_index_keys(nodes), np.ones_like(members), members, 0 * members
    )
    shards, lengths = exchange.count_keys_per_shard(keys, n_shards)
    payload = {"keys": keys.view(np.int64), **summary}
    routing_cols = {
        "block": np.full(len(shards), nodes["block"][0].as_py()),
        "shard": shards,
    }
    return pa.table(
        routing_cols
        | {name: to_list_array(array, lengths) for name, array in payload.items()}
    )


def _reply_with_shared_totals(parcels: pa.Table) -> pa.Table:
    """Reply to each block with the totals for its keys that are shared by multiple nodes."""
    keys = flatten_lists(parcels["keys"])
    _, inverse, totals = _merge(
        keys, *(flatten_lists(parcels[name]) for name in SUMMARY)
    )
    is_shared = totals["sizes"][inverse] > 1
    lengths = np.bincount(
        lengths_to_segment_ids(list_lengths(parcels["keys"]))[is_shared],
        minlength=len(parcels),
    )
    payload = {"keys": keys[is_shared]} | {
        name: totals[name][inverse[is_shared]] for name in SUMMARY
    }
    list_cols = {
        name: to_list_array(values, lengths) for name, values in payload.items()
    }
    routing_cols = {name: parcels[name] for name in ("block", "shard")}
    return pa.table(routing_cols | list_cols).filter(lengths > 0)


def _assign_buckets(nodes: pa.Table, answers: pa.Table) -> pa.Table:
    """Return nodes that share a key, with their buckets. Keys with the same nodes form one bucket."""
    answers = answers.sort_by("shard")
    shared_keys = flatten_lists(answers["keys"]).view(np.uint64)
    keys = _get_index_keys(nodes)
    shared_idx = np.searchsorted(shared_keys, keys)
    matched_idx = np.flatnonzero(
        np.append(shared_keys, np.uint64(0))[shared_idx] == keys
    )
    size, leader, hash_sums = (
        flatten_lists(answers[name])[shared_idx[matched_idx]] for name in SUMMARY
    )
    row, position = np.divmod(matched_idx, SIGNATURE_LENGTH)
    bucket = _hash_members(leader, hash_sums)

    first_idx = np.sort(np.unique(bucket + row, return_index=True)[1])
    fields = {"bucket": bucket, "place": position, "size": size, "leader": leader}
    buckets = pa.StructArray.from_arrays(
        [values[first_idx] for values in fields.values()], fields
    )
    lengths = np.bincount(row[first_idx], minlength=len(nodes))
    bucketed = nodes.select(["node", *SKETCH]).append_column(
        "buckets", to_list_array(buckets, lengths)
    )
    return bucketed.filter(lengths > 0)


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """For each row of the sorted columns, return the exclusive end of its run of equal rows."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    ends = np.append(np.flatnonzero(is_boundary) + 1, len(columns[0]))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _compare_tiles(members: pa.Table, percent: int) -> pa.Table:
    """Compare each tile's members across components, emitting a pair only in its first bucket."""
    sketches = Sketches.of(members)
    nodes = members["node"].to_numpy()
    row = lengths_to_segment_ids(list_lengths(members["tiles"]))
    tile, position = (
        field.to_numpy()
        for field in members["tiles"].combine_chunks().flatten().flatten()
    )
    component = members["component"].to_numpy()[row]
    order = np.lexsort((component, tile))
    row, tile, position, component = (
        column[order] for column in (row, tile, position, component)
    )
    right_start = _run_ends(tile, component)
    n_pairs = _run_ends(tile) - right_start

    pairs = [np.empty((2, 0), np.int64)]
    for chunk in split_by_budget(n_pairs, PAIRS_AT_ONCE):
        left_idx = chunk.start + lengths_to_segment_ids(n_pairs[chunk])
        a = row[left_idx]
        b = row[right_start[left_idx] + lengths_to_positions(n_pairs[chunk])]
        candidates = sketches.candidates(a, b, percent)
        is_first = (
            minhash.first_shared_key(sketches.errors(a[candidates], b[candidates]))
            == position[left_idx[candidates]]
        )
        pairs.append(
            np.sort(
                [nodes[a[candidates[is_first]]], nodes[b[candidates[is_first]]]], axis=0
            )
        )
    return pa.table(dict(zip("ab", np.hstack(pairs))))


def _compare_with_leaders(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stacked = pa.RecordBatch.from_struct_array(
            pa.concat_arrays([batch["own"], batch["leading"]])
        )
        rows = np.arange(len(batch))
        candidates = Sketches.of(stacked).candidates(rows, rows + len(batch), percent)
        yield batch.select(["a", "b"]).take(candidates)


@dataclass(frozen=True)
class HammingIndex:
    """The nodes that share a bucket with another node, with their sketches and ``buckets``."""

    nodes: DataFrame
    n_members: int
    largest_bucket: int

    @classmethod
    def of(cls, nodes: DataFrame, n_nodes: int) -> HammingIndex:
        """Index a checkpointed table of distinct ``node`` IDs and their sketches."""
        n_partitions = max(
            n_nodes // NODES_PER_BLOCK, get_task_slots(nodes.sparkSession)
        )
        blocks_df = nodes.select(
            "node", *SKETCH, F.pmod(F.xxhash64("node"), n_partitions).alias("block")
        )
        replies_df = (
            blocks_df.select("block", "node", "signature")
            .groupBy("block")
            .applyInArrow(
                lambda block: _summarize_block(block, n_partitions), SUMMARY_SCHEMA
            )
            .groupBy("shard")
            .applyInArrow(_reply_with_shared_totals, SUMMARY_SCHEMA)
        )
        schema = f"node long, {SKETCH_SCHEMA}, {BUCKETS_SCHEMA}"
        indexed_df, metrics = checkpoint_with_metrics(
            exchange.cogroup(blocks_df, replies_df, "block", _assign_buckets, schema),
            n_members="coalesce(sum(size(buckets)), 0)",
            largest_bucket="coalesce(max(array_max(buckets.size)), 0)",
        )
        return cls(indexed_df, **metrics)

    def leader_pairs(self, percent: int) -> DataFrame:
        """Return candidates ``(a, b)`` where ``a`` is the minimum node in a bucket of ``b``."""
        sketch_expr = f"struct({', '.join(SKETCH)})"
        eligible_expr = f"filter(buckets, b -> b.size >= {MIN_LED_SIZE})"
        leaders_df = self.nodes.selectExpr(
            "node AS a",
            f"{sketch_expr} AS leading",
            f"array_max(filter({eligible_expr}, b -> b.leader = node).size) AS followers",
        ).filter("followers IS NOT NULL")
        followers_df = self.nodes.selectExpr(
            "node AS b",
            f"{sketch_expr} AS own",
            f"explode(array_except({eligible_expr}.leader, array(node))) AS a",
        )
        lookup = Lookup.of(
            leaders_df.select("a", "leading.*", "followers"), load="followers"
        )
        pairs_df = lookup.select("a", f"{sketch_expr} AS leading").join(
            followers_df, "a", spread_by=["b"]
        )
        return pairs_df.mapInArrow(
            partial(_compare_with_leaders, percent=percent), PAIR_SCHEMA
        )

    def crossing_pairs(self, components_df: DataFrame, percent: int) -> DataFrame:
        """Return all candidates ``(a, b)`` not connected in ``components_df(node, component)``."""
        members_df = self.nodes.join(components_df, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        small_buckets_expr = f"filter(buckets, b -> b.size <= {MAX_TILE_SIZE})"
        tiled_df = members_df.withColumn(
            "tiles",
            F.expr(
                f"transform({small_buckets_expr}, b -> struct(b.bucket AS tile, b.place AS place))"
            ),
        ).drop("buckets")
        n_members = self.n_members
        if self.largest_bucket > MAX_TILE_SIZE:
            split_df, n_split = _split_large_buckets(members_df)
            tiled_df = tiled_df.unionByName(split_df)
            n_members = n_members + n_split

        # A sketch is replicated to every shard with one of its tiles, so fewer shards shuffle less.
        n_shards = max(
            n_members // MEMBERS_PER_SHARD, get_task_slots(members_df.sparkSession)
        )
        shard_expr = f"pmod(t.tile, {n_shards})"
        return (
            tiled_df.selectExpr(
                "*",
                f"explode(array_distinct(transform(tiles, t -> {shard_expr}))) shard",
            )
            .withColumn("tiles", F.expr(f"filter(tiles, t -> {shard_expr} = shard)"))
            .groupBy("shard")
            .applyInArrow(lambda rows: _compare_tiles(rows, percent), PAIR_SCHEMA)
            .distinct()
        )


def _split_large_buckets(members_df: DataFrame) -> tuple[DataFrame, int]:
    """Partition large buckets, creating one tile for each pair of partitions to compare.

    A bucket's largest component gets dedicated partitions, which are not compared with each other.
    Returns one row per member and tile, and the estimated row count.
    """
    columns = "node", "component", *SKETCH
    large_buckets_df = members_df.select(*columns, F.inline("buckets")).filter(
        f"size > {MAX_TILE_SIZE}"
    )
    partition_size = MAX_TILE_SIZE // 2
    layouts = Lookup.of(
        large_buckets_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(component, count) AS main"),
            F.expr(f"ceil(max(count) / {partition_size}) AS n_main"),
            F.expr(f"ceil((sum(count) - max(count)) / {partition_size}) AS n_other"),
        )
        .filter("n_other > 0"),
        load="n_main + n_other",
        n_rows=f"coalesce(sum(n_other * (n_other + 2 * n_main)), 0) * {partition_size}",
    )
    partition_expr = "if(component = main, n_other + pmod(hash(node), n_main), pmod(hash(node), n_other))"
    partners_expr = "sequence(0L, n_other + if(component = main, 0, n_main) - 1)"
    tile_expr = "xxhash64(bucket, least(part, partner), greatest(part, partner))"
    tiled_df = (
        layouts.join(large_buckets_df, "bucket", spread_by=["node"])
        .selectExpr(
            "*", f"{partition_expr} AS part", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(*columns, f"array(struct({tile_expr} AS tile, place)) AS tiles")
    )
    return tiled_df, layouts.measures["n_rows"]
