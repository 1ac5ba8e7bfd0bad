"""Incrementally updated tables in a versioned store.

Each change is written as a separate layer, at a cost proportional to its size, and layers are
merged on read. Once a table has ``max_layers`` layers, the next write compacts the newest ones.
An older layer is included only when the newer ones approach its size, so each row is rewritten a
logarithmic number of times and small changes do not rewrite a large base layer.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup
from wordkin.operators.words import tally
from wordkin.operators.words.counts import Counts
from wordkin.runtime.session import estimate_task_count
from wordkin.sources.versioned import Snapshot, TableWrite

MAX_LAYERS = 16
# A layer is compacted once the newer layers total this fraction of its size.
MERGE_SHARE = 0.5
# Aggregating stored counts takes roughly 30 times their on-disk size in memory.
STORED_BYTES_PER_TASK = 4 << 20
# Maximum number of words encoded as ids when aggregating daily pairs, regardless of vocabulary size.
MAX_NUMBERED_WORDS = 100_000


def _select_layers_to_compact(
    snapshot: Snapshot, layers: list[str], max_layers: int
) -> list[str]:
    """Return the most recent ``layers`` that the next write must compact, oldest first."""
    to_compact, total_size = [], 0
    for layer in reversed(layers if len(layers) >= max_layers else []):
        layer_size = snapshot.size(layer)
        if to_compact and total_size < MERGE_SHARE * layer_size:
            break
        to_compact = [layer, *to_compact]
        total_size = total_size + layer_size
    return to_compact


def _get_partition_value(layer: str) -> str:
    return layer.rpartition("=")[2]


def append(
    snapshot: Snapshot, table: str, rows: DataFrame, max_layers: int = MAX_LAYERS
) -> TableWrite:
    """Build a write that appends ``rows`` to an append-only table."""
    to_compact = _select_layers_to_compact(
        snapshot, snapshot.folders(table), max_layers
    )
    merged_df = (
        rows.unionByName(snapshot.read(table, to_compact)) if to_compact else rows
    )
    return TableWrite(table, merged_df, merged=tuple(to_compact))


@dataclass(frozen=True)
class AdditiveTable:
    """A table whose value columns are summed by ``keys``. Rows whose ``count`` sums to 0 are dropped.

    If ``partition`` names a date or numeric key column, each partition has its own layers, which
    are compacted only by writes to that partition.
    """

    name: str
    keys: tuple[str, ...]
    count: str
    max_layers: int = MAX_LAYERS
    partition: str | None = None

    def _merge(self, rows: DataFrame) -> DataFrame:
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}")
            for name in rows.columns
            if name not in self.keys
        )
        return rows.groupBy(*self.keys).agg(*sum_exprs).filter(f"{self.count} != 0")

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table, summing all layers by key.

        Keys are unique within a layer, so map-side aggregation would only cause spills.
        """
        df = snapshot.read(self.name)
        layers = snapshot.folders(self.name)
        if len(layers) < 2:
            return df
        return self._add_up(
            snapshot, df, {layer: snapshot.size(layer) for layer in layers}
        )

    def _add_up(
        self, snapshot: Snapshot, rows: DataFrame, sizes: dict[str, int]
    ) -> DataFrame:
        n_tasks = estimate_task_count(
            snapshot.spark, sum(sizes.values()), STORED_BYTES_PER_TASK
        )
        return self._merge(rows.repartition(n_tasks, *self.keys))

    def _due(self, snapshot: Snapshot, delta_df: DataFrame) -> list[str]:
        if self.partition is None:
            return _select_layers_to_compact(
                snapshot, snapshot.folders(self.name), self.max_layers
            )
        partition_layers = defaultdict(list)
        for folder in snapshot.folders(self.name):
            partition_layers[_get_partition_value(folder)].append(folder)
        if all(len(layers) < self.max_layers for layers in partition_layers.values()):
            return []
        changed_partitions = (
            delta_df.selectExpr(f"string({self.partition})").distinct().collect()
        )
        to_compact = (
            _select_layers_to_compact(
                snapshot, partition_layers[value], self.max_layers
            )
            for (value,) in changed_partitions
        )
        return [layer for layers in to_compact for layer in layers]

    def add(self, snapshot: Snapshot, delta_df: DataFrame) -> TableWrite:
        """Build a write that adds ``delta_df``, which must have one row per key."""
        to_compact = self._due(snapshot, delta_df)
        df = (
            self._merge(delta_df.unionByName(snapshot.read(self.name, to_compact)))
            if to_compact
            else delta_df
        )
        return TableWrite(
            self.name, df, merged=tuple(to_compact), layer_per=self.partition
        )


@dataclass(frozen=True)
class UpsertTable:
    """A table in which a row replaces any earlier row with the same ``key``."""

    name: str
    key: str
    max_layers: int = MAX_LAYERS

    def _layers(self, snapshot: Snapshot, folders: list[str]) -> list[DataFrame]:
        return [snapshot.read(self.name, [folder]) for folder in folders]

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        # Aggregate only the keys of the newer layers, so the large base layer is just filtered.
        base_df, *update_dfs = (
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layers)
        )
        updates_df = reduce(DataFrame.unionByName, update_dfs)
        latest_layer_lookup = Lookup.of(
            updates_df.groupBy(self.key).agg(F.expr("max(_layer) AS _newest"))
        )
        return (
            latest_layer_lookup.join(base_df.unionByName(updates_df), self.key, "left")
            .filter("_layer = coalesce(_newest, 0)")
            .select(layers[0].columns)
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        folders = snapshot.folders(self.name)
        if len(folders) < 2:
            return snapshot.read(self.name)
        return self._merge(self._layers(snapshot, folders))

    def put(self, snapshot: Snapshot, updates_df: DataFrame) -> TableWrite:
        """Build a write that upserts ``updates_df``, which must have one row per key."""
        to_compact = _select_layers_to_compact(
            snapshot, snapshot.folders(self.name), self.max_layers
        )
        df = (
            self._merge([*self._layers(snapshot, to_compact), updates_df])
            if to_compact
            else updates_df
        )
        return TableWrite(self.name, df, merged=tuple(to_compact))


WORD_COUNTS = AdditiveTable("word_counts", ("word",), "n_word")
PAIR_COUNTS = AdditiveTable("pair_counts", ("word_a", "word_b"), "n_ab")


@dataclass(frozen=True)
class DailyPairTable(AdditiveTable):
    """Positive counts ``n_ab`` per ``post_day`` and pair word_a < word_b, partitioned by day.

    Aggregating the layers shuffles nearly every stored row. To reduce shuffle size, pairs of the
    most frequent words in the store's :data:`WORD_COUNTS` are encoded as sorted ids. All other pairs
    are shuffled unencoded, so the result does not depend on the stored word counts.
    """

    keys: tuple[str, ...] = ("post_day", "word_a", "word_b")
    count: str = "n_ab"
    partition: str | None = "post_day"

    def _add_up(
        self, snapshot: Snapshot, rows: DataFrame, sizes: dict[str, int]
    ) -> DataFrame:
        word_ids = _build_word_id_lookup(snapshot)
        if word_ids is None:
            return super()._add_up(snapshot, rows, sizes)
        lookup_a, lookup_b = (
            word_ids.select(f"word AS word_{side}", f"word_id AS id_{side}")
            for side in "ab"
        )
        joined_df = lookup_b.join(
            lookup_a.join(rows, "word_a", "left"), "word_b", "left"
        )
        has_ids = F.expr(
            "id_a IS NOT NULL AND id_b IS NOT NULL AND post_day IS NOT NULL"
        )

        sums_df = _sum_daily_pairs_by_id(joined_df.filter(has_ids), sizes)
        decoded_df = lookup_b.join(lookup_a.join(sums_df, "id_a"), "id_b").selectExpr(
            "date_from_unix_date(day) AS post_day",
            "least(word_a, word_b) AS word_a",
            "greatest(word_a, word_b) AS word_b",
            "n_ab",
        )
        unencoded_df = joined_df.filter(~has_ids).select(rows.columns)
        return super()._add_up(snapshot, unencoded_df, sizes).unionByName(decoded_df)


def _build_word_id_lookup(snapshot: Snapshot) -> Lookup | None:
    """Give the most frequent words an increasing ``word_id``; None if missing or too big to broadcast."""
    if WORD_COUNTS.name not in snapshot.tables:
        return None
    top_words_df = (
        WORD_COUNTS.read(snapshot)
        .orderBy(F.desc("n_word"), "word")
        .limit(MAX_NUMBERED_WORDS)
    )
    word_ids = Lookup.of(
        top_words_df.selectExpr("word", "monotonically_increasing_id() AS word_id")
    )
    return word_ids if word_ids.is_small else None


def _sum_daily_pairs_by_id(pairs_df: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Aggregate pairs into ``(day, id_a, id_b, n_ab)``, with the rarer word first.

    Each bucket is a slice of one day, so a task reading a layer writes to only a few buckets. The
    number of slices per day is set by the largest day, according to the layer ``sizes``.
    """
    day_sizes = Counter()
    for layer, size in sizes.items():
        day_sizes[_get_partition_value(layer)] += size
    n_slices = math.ceil(max(day_sizes.values()) / STORED_BYTES_PER_TASK)
    n_tasks = estimate_task_count(
        pairs_df.sparkSession, day_sizes.total(), STORED_BYTES_PER_TASK
    )

    normalized_df = pairs_df.selectExpr(
        "bigint(unix_date(post_day)) AS day",
        "greatest(id_a, id_b) AS id_a",
        "least(id_a, id_b) AS id_b",
        "n_ab",
    )
    bucket = F.expr(f"int(pmod(day * {n_slices} + id_a % {n_slices}, {2**31}))")
    return tally.sum_counts(
        normalized_df.withColumn("bucket", bucket), ["day", "id_a", "id_b"], n_tasks
    )


def read_stored_total(snapshot: Snapshot) -> int:
    """Return the running total of units from the snapshot's ``notes`` metadata."""
    return snapshot.notes.get("n_units", 0)


def read_stored_counts(snapshot: Snapshot) -> Counts:
    return Counts(
        read_stored_total(snapshot),
        WORD_COUNTS.read(snapshot),
        PAIR_COUNTS.read(snapshot),
    )


def commit_counts(
    snapshot: Snapshot, delta: Counts, *writes: TableWrite, **notes: Any
) -> Snapshot:
    """Add ``delta`` to the word, pair and unit counts in one commit with ``writes`` and ``notes``."""
    return snapshot.commit(
        WORD_COUNTS.add(snapshot, delta.words),
        PAIR_COUNTS.add(snapshot, delta.pairs),
        *writes,
        n_units=read_stored_total(snapshot) + delta.n_units,
        **notes,
    )
