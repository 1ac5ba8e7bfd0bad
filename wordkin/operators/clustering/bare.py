"""Sample initial centers from vectors that have no ids.

Duplicate vectors count as separate rows, but nothing in the data distinguishes them, and their
position in a file depends on the partitioning. Each row is therefore modeled as having an
exponentially distributed arrival time, and the first ``k`` arrivals are sampled. The waiting time
for the next of ``n`` remaining duplicates is exponential with rate ``n`` (Rényi, 1953), so sampling
needs only a count per distinct vector.
"""

from __future__ import annotations

import heapq
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions.vectors import uniform_hash
from wordkin.operators.clustering.centers import Centers
from wordkin.operators.clustering.seeding import DEFAULT_SEED, check_sample_size
from wordkin.operators.ranking import top_k_per_group
from wordkin.runtime.scratch import checkpoint
from wordkin.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class SeedSample:
    """The sampled ``centers`` and all input ``rows``.

    The added ``seed_of`` column holds the id of the cluster a row initializes, or null.
    """

    centers: Centers
    rows: DataFrame


def _sample_seed_keys(
    keyed_df: DataFrame, k: int, seed: int
) -> list[tuple[int, int, int]]:
    """Return each sampled row's ``_key``, rank among its duplicates and cluster id."""
    first_arrivals = (
        keyed_df.groupBy("_key")
        .count()
        .select(
            (-F.ln(uniform_hash(seed, "_key")) / F.col("count")).alias("time"),
            "_key",
            "count",
        )
        .orderBy("time", "_key")
        .limit(k)
    )
    heap = [tuple(row) for row in first_arrivals.collect()]
    rng = np.random.default_rng(abs(seed))
    sample_counts = Counter()
    samples = []
    while heap and len(samples) < k:
        time, key, n_left = heapq.heappop(heap)
        sample_counts[key] += 1
        samples.append((key, sample_counts[key], len(samples)))
        if n_left > 1:
            heapq.heappush(
                heap, (time + rng.exponential(1 / (n_left - 1)), key, n_left - 1)
            )
    return samples


def draw(df: DataFrame, k: int, seed: int = DEFAULT_SEED) -> SeedSample:
    """Sample ``k`` rows uniformly without replacement, or all rows if there are fewer.

    The sampled vectors do not depend on partitioning or row order. Only hashes are shuffled, and
    only rows matching a sampled vector are checkpointed, in order to select one row per cluster.
    """
    check_sample_size(df, k)
    keyed_df = df.withColumn("_key", F.xxhash64("vector"))
    schema = "_key bigint, rank int, seed_of bigint"
    seed_keys = F.broadcast(
        create_local_dataframe(
            df.sparkSession, _sample_seed_keys(keyed_df, k, seed), schema
        )
    )

    matched_df = keyed_df.join(seed_keys, "_key", "left_semi")
    indexed_df = checkpoint(
        matched_df.withColumn("_row", F.monotonically_increasing_id())
    )
    ranked_df = top_k_per_group(
        indexed_df.select("_key", "_row", "vector"), ["_key"], ["_row"], k
    )
    seeds = checkpoint(ranked_df.join(seed_keys, ["_key", "rank"]))
    tagged_df = indexed_df.join(
        F.broadcast(seeds.select("_row", "seed_of")), "_row", "left"
    )
    unmatched_df = keyed_df.join(seed_keys, "_key", "left_anti")
    return SeedSample(
        Centers.of(seeds.select("seed_of", "vector").collect()),
        tagged_df.unionByName(unmatched_df, allowMissingColumns=True).select(
            *df.columns, "seed_of"
        ),
    )
