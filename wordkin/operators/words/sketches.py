"""Approximate counts from mergeable sketches, for when the pair table is too expensive to build."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once
from wordkin.operators.arrays import sum_arrays, to_vectors
from wordkin.operators.lookup import Lookup
from wordkin.operators.words import units
from wordkin.operators.words.index import CheckpointedUnits
from wordkin.operators.words.pairing import (
    pairs_within,
    build_stripes,
    distribute_tiles,
)
from wordkin.operators.words.profile import merge_counts, unit_kinds
from wordkin.runtime.session import estimate_task_count

# HyperLogLog precisions (log2 of the register count). Their standard errors are 0.8% and 1.6%.
TOTAL_PRECISION = 14
PER_WORD_PRECISION = 12

# A unit's sketch takes about this many bytes per word, capped at one byte per register.
SKETCH_BYTES_PER_WORD = 8
BYTES_PER_ENTRY = 100
BYTES_MERGED_PER_TASK = 192 << 20

# A cell's expected overcount is 1/524,288 of all pair occurrences. By Markov's inequality, all
# three cells of a pair overcount by more than 1/100,000 of them with a probability below 0.7%.
COUNT_MIN_DEPTH = 3
COUNT_MIN_WIDTH_BITS = 19
CELLS_PER_PAGE = 1024
PAIRS_SKETCHED_PER_TASK = 500_000_000

HASHED_WORDS = "transform(words, word -> xxhash64(word))"

Fingerprints = TypeVar("Fingerprints", Column, np.ndarray)


def _approx_count_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, TOTAL_PRECISION))


def _same_bucket_pairs(hashed_sets: DataFrame) -> DataFrame:
    """Return the ``fingerprint`` of each pair whose word hashes share their leading ``bits``.

    Each unit's sorted hashes are first split into one run per hash bucket, so cross-bucket pairs
    are never generated.
    """
    is_new_bucket = "shiftrightunsigned(shiftrightunsigned(words[i - 1] ^ words[i], 1), 63 - bits) != 0"
    boundaries = f"filter(sequence(0, size(words)), i -> i = 0 OR i = size(words) OR {is_new_bucket})"
    runs = (
        hashed_sets.select(
            "unit", "bits", "words", evaluate_once(F.expr(boundaries)).alias("cuts")
        )
        .selectExpr("*", "posexplode(cuts) AS (run, start)")
        .withColumn("length", F.expr("get(cuts, run + 1) - start"))
        .filter("length > 1")
        .selectExpr("unit", "bits", "slice(words, start + 1, length) AS words")
    )
    pairs = pairs_within(runs, "words", "first", "second")
    return pairs.selectExpr("unit", "bits", "first ^ second AS fingerprint")


def estimate_summary(posts: DataFrame, sampling_error: float = 0.005) -> DataFrame:
    """Count units and distinct words, and estimate distinct ordered pairs, for both unit types.

    Words are hashed into c buckets, and only same-bucket pairs are counted. That samples each of
    the P distinct pairs with probability 1/c, pairwise independently (Pagh and Tsourakakis, 2012),
    for a relative standard error below ``sqrt(c / P)``. c is the largest power of two that keeps
    this within ``sampling_error``, given that every word has at least the partners of its longest
    unit.
    """
    word_sets = units.word_sets(units.split_both_units(posts))
    hashed = CheckpointedUnits.of(
        word_sets.selectExpr("unit", f"sort_array({HASHED_WORDS}) AS words")
    )
    entries = hashed.entries("unit", "size(words) - 1 AS n_partners")
    bucket_bits = f"int(log2(greatest(sum(n_partners) / 2 * {sampling_error**2}D, 1)))"
    unit_stats = Lookup.of(
        entries.groupBy("unit", "word")
        .agg(F.max("n_partners").alias("n_partners"))
        .groupBy("unit")
        .agg(F.expr("count(*) AS approx_words"), F.expr(f"{bucket_bits} AS bits")),
        load="approx_words",
    )
    pair_estimate = F.expr("shiftleft(2L, max(bits))") * _approx_count_distinct(
        "fingerprint"
    )
    sampled = _same_bucket_pairs(unit_stats.join(hashed.rows, "unit"))
    pair_counts = sampled.groupBy("unit").agg(pair_estimate.alias("approx_pairs"))
    unit_counts = hashed.rows.groupBy("unit").agg(F.expr("count(*) AS n_units"))
    return merge_counts(
        "unit",
        unit_kinds(posts),
        unit_counts,
        unit_stats.table.drop("bits"),
        pair_counts,
    )


def _repartition_for_merge(checkpointed: CheckpointedUnits) -> DataFrame:
    """Repartition units if needed, so the per-word copies of their sketches sort in memory."""
    sketch_bytes = min(
        2 * checkpointed.n_pair_occurrences * SKETCH_BYTES_PER_WORD,
        checkpointed.n_entries << PER_WORD_PRECISION,
    )
    n_bytes = sketch_bytes + checkpointed.n_entries * BYTES_PER_ENTRY
    if n_bytes <= BYTES_MERGED_PER_TASK:
        return checkpointed.rows
    n_tasks = estimate_task_count(
        checkpointed.rows.sparkSession, n_bytes, BYTES_MERGED_PER_TASK
    )
    return checkpointed.rows.repartition(n_tasks, "unit_id")


def estimate_partner_counts(word_sets: DataFrame) -> DataFrame:
    """Return each word's exact ``n_units`` and approximate count of distinct co-occurring words.

    No pairs are generated: each unit is sketched once, and the sketches are merged per word.
    """
    unit_sketches = (
        _repartition_for_merge(CheckpointedUnits.of(word_sets.select("words")))
        .selectExpr("unit_id", "explode(words) AS word")
        .groupBy("unit_id")
        .agg(
            F.collect_list("word").alias("words"),
            F.hll_sketch_agg("word", PER_WORD_PRECISION).alias("sketch"),
        )
    )
    partner_estimate = (
        "greatest(hll_sketch_estimate(hll_union_agg(sketch)) - 1, 0) AS approx_partners"
    )
    return (
        unit_sketches.selectExpr("explode(words) AS word", "sketch")
        .groupBy("word")
        .agg(F.expr("count(*) AS n_units"), F.expr(partner_estimate))
    )


def _cell_indices(
    fingerprints: Fingerprints, shift_right: Callable
) -> Iterator[Fingerprints]:
    """Yield a pair's cell index in each sketch row, using different fingerprint bits per row.

    A fingerprint is the XOR of the two words' hashes, so their order does not matter.
    """
    width = 1 << COUNT_MIN_WIDTH_BITS
    for row in range(COUNT_MIN_DEPTH):
        bits = shift_right(fingerprints, row * COUNT_MIN_WIDTH_BITS)
        yield row * width + (bits - shift_right(bits, COUNT_MIN_WIDTH_BITS) * width)


def sketch_pair_counts(word_sets: DataFrame) -> DataFrame:
    """Build a Count-Min sketch of all pair counts (Cormode and Muthukrishnan, 2005).

    The result is a table of ``(page, cells)`` that takes 12 MB regardless of corpus size. Unlike
    the output of Spark's ``count_min_sketch``, it can be queried with a join.
    """
    n_cells = COUNT_MIN_DEPTH << COUNT_MIN_WIDTH_BITS
    hashed = CheckpointedUnits.of(word_sets.selectExpr(f"{HASHED_WORDS} AS words"))
    n_tasks = estimate_task_count(
        word_sets.sparkSession, hashed.n_pair_occurrences, PAIRS_SKETCHED_PER_TASK
    )
    stripes = build_stripes(
        distribute_tiles(hashed.rows.select("words"), "words", n_tasks), "owner"
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        counts = np.zeros(n_cells, dtype=np.int64)
        for batch in batches:
            owners = np.repeat(
                batch["owner"].to_numpy(), batch["partners"].value_lengths()
            )
            for cells in _cell_indices(
                owners ^ batch["partners"].flatten().to_numpy(), np.right_shift
            ):
                np.add.at(counts, cells, 1)
        yield counts

    pages = (
        sum_arrays(stripes, sketch_partition, n_cells)
        .astype(np.int64)
        .reshape(-1, CELLS_PER_PAGE)
    )
    table = pa.table({"page": np.arange(len(pages)), "cells": to_vectors(pages)})
    return word_sets.sparkSession.createDataFrame(table)


def estimate_requested_counts(sketch: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``approx_count``, which never underestimates, to each ``(word_a, word_b)`` request."""
    # A null word or a word paired with itself has a null fingerprint, so its estimate is 0.
    fingerprint = F.expr(
        "if(word_a != word_b, xxhash64(word_a) ^ xxhash64(word_b), NULL)"
    )
    # Safe to broadcast: the sketch's size is fixed by the constants above.
    pages = F.broadcast(sketch)
    estimates = requests.withColumn("approx_count", F.expr("bigint(NULL)"))
    for cell in _cell_indices(fingerprint, F.shiftright):
        estimates = (
            estimates.withColumn("cell", cell)
            .withColumn("page", F.expr(f"cell DIV {CELLS_PER_PAGE}"))
            .join(pages, "page", "left")
            .selectExpr(
                *requests.columns,
                f"least(approx_count, cells[int(cell % {CELLS_PER_PAGE})]) AS approx_count",
            )
        )
    return estimates.fillna({"approx_count": 0})
