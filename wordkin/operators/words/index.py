"""Exact co-occurrence counting, the basis of every score in the package.

Words are encoded as integer ids that sort from rare to frequent, and each pair is keyed by its
rarer word. Plain counts are pre-aggregated in each task and then summed (:mod:`.tally`).

Other aggregations split the pairs by key frequency and use a different strategy for each part:

* Most pairs have a non-hot key. They seldom repeat within a task, so map-side aggregation would
  gain little. They are shuffled as stripes, a word with an array of partners, and are exploded only
  on the reduce side. None of these keys is frequent enough to overload a core.
* Pairs with a hot key consist of two frequent words. There are few of them and they repeat often,
  so they are aggregated before the shuffle, which removes their skew.

These are the "stripes" and "pairs" methods of Lin and Dyer, *Data-Intensive Text Processing with
MapReduce* (2010), section 3.2.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup
from wordkin.operators.words import pairing, tally
from wordkin.runtime.scratch import checkpoint_with_metrics
from wordkin.runtime.session import get_task_slots, estimate_task_count

log = logging.getLogger(__name__)

PAIR_IDS = ("id_a", "id_b")
PAIRS_OF_UNIT = "(bigint(size(words)) * (size(words) - 1) DIV 2)"

# Larger map tasks pre-aggregate more pairs; reduce tasks are limited by memory.
PAIRS_FORMED_PER_TASK = 16_000_000
PAIRS_COUNTED_PER_TASK = 1_000_000

# A word is a hot key once it has about this fraction of one core's stripes. A per-task threshold
# would mark more words as hot as the corpus grows, though their pairs seldom repeat within a task.
COMMON_SHARE = 1 / 32

# An id is the bit length of the word's count, followed by this many bits of serial number.
SERIAL_BITS = 56


@dataclass(frozen=True)
class CheckpointedUnits:
    """Checkpointed word sets, each with a ``unit_id``, and their summary metrics."""

    rows: DataFrame
    n_units: int
    n_entries: int
    n_pair_occurrences: int
    max_words: int

    @classmethod
    def of(cls, word_sets: DataFrame) -> CheckpointedUnits:
        checkpointed, metrics = checkpoint_with_metrics(
            word_sets.withColumn("unit_id", F.monotonically_increasing_id()),
            n_units="count(*)",
            n_entries="coalesce(sum(size(words)), 0)",
            n_pair_occurrences=f"coalesce(sum({PAIRS_OF_UNIT}), 0)",
            max_words="coalesce(max(size(words)), 0)",
        )
        log.info("saved word sets: %s", metrics)
        return cls(checkpointed, **metrics)

    def entries(self, *columns: str) -> DataFrame:
        """Explode to one row per unit and ``word``, keeping the given unit columns."""
        return self.rows.selectExpr(*columns, "explode(words) AS word")

    def word_counts(self, *by: str) -> DataFrame:
        """Count the units containing each ``word`` per group, as ``n_word``."""
        return self.entries(*by).groupBy(*by, "word").agg(F.expr("count(*) AS n_word"))


def _partial_collect_ids(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Group each Arrow batch by ``keys`` and collect the ids into a ``word_ids`` array.

    This is a partial ``collect_list``. Spark's built-in would sort all rows of the task.
    """

    def collect_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            id_lists = groups.aggregate([("word_id", "list")]).select(
                [*keys, "word_id_list"]
            )
            yield from id_lists.rename_columns([*keys, "word_ids"]).to_batches()

    schema = entries.selectExpr(*keys, "array(word_id) AS word_ids").schema
    collected = entries.select(*keys, "word_id").mapInArrow(collect_ids, schema)
    # Sorted ids compress better.
    return collected.withColumn("word_ids", F.sort_array("word_ids"))


class WordIndex:
    """A vocabulary index over a set of units, with methods to count their word pairs.

    Args:
        units: the word sets to count.
        by: grouping columns. Each group is counted separately.
        min_count: the minimum number of units a pair must occur in. Rarer words cannot be in such a
            pair and are pruned before pairing; totals and remaining counts do not change.
        only: a table of distinct ``word`` values to which the vocabulary is restricted.
    """

    def __init__(
        self,
        units: CheckpointedUnits,
        by: Sequence[str] = (),
        min_count: int = 1,
        only: DataFrame | None = None,
    ):
        self.units = units
        self.by = list(by)
        self.min_count = min_count

        frequent = units.word_counts(*by).filter(f"n_word >= {min_count}")
        filtered = (
            frequent if only is None else frequent.join(only, "word", "left_semi")
        )
        # The most frequent words get adjacent ids, which compress well.
        ordered = filtered.orderBy(*by, F.desc("n_word"), "word")
        id_prefix = f"shiftleft(bigint(length(bin(n_word))), {SERIAL_BITS})"
        self.vocabulary = Lookup.of(
            ordered.selectExpr(
                "*", f"{id_prefix} + monotonically_increasing_id() AS word_id"
            ),
            load="n_word",
        )

    @classmethod
    def of(
        cls,
        word_sets: DataFrame,
        by: Sequence[str] = (),
        min_count: int = 1,
        keep: Sequence[str] = (),
    ) -> WordIndex:
        """Index ``word_sets``, checkpointing only the words and the ``by`` and ``keep`` columns."""
        return cls(
            CheckpointedUnits.of(word_sets.select(*by, *keep, "words")), by, min_count
        )

    def encoded_units(self, *columns: str, where: str = "true") -> DataFrame:
        """Return the sorted ``word_ids`` and the given columns of each unit with indexed words.

        ``where`` is a SQL predicate on the units. Ids resolved by a broadcast join stay adjacent
        and are shuffled as one row per unit. Any others are merged with them after the shuffle.
        """
        filtered_units = replace(self.units, rows=self.units.rows.filter(where))
        entries = filtered_units.entries(*self.by, *columns, "unit_id")
        id_lookup = self.vocabulary.select(*self.by, "word", "word_id")
        encoded = id_lookup.join_stored(
            entries, [*self.by, "word"], match_nulls=self.by
        )
        keys = ["unit_id", *columns]
        ids_agg = F.collect_list("word_id")
        if id_lookup.broadcasts_most:
            encoded = _partial_collect_ids(encoded, keys)
            ids_agg = F.flatten(F.collect_list("word_ids"))
        return (
            encoded.repartition(self._n_tasks(PAIRS_FORMED_PER_TASK), "unit_id")
            .groupBy(keys)
            .agg(F.sort_array(ids_agg).alias("word_ids"))
            .drop("unit_id")
        )

    def _n_tasks(self, pairs_per_task: int) -> int:
        spark = self.units.rows.sparkSession
        return estimate_task_count(spark, self.units.n_pair_occurrences, pairs_per_task)

    def _stripes(self, *columns: str, nest: bool = False) -> DataFrame:
        """Build stripes from the encoded units. Only multi-tile units are repartitioned again."""
        is_short = f"size(words) <= {pairing.TILE_SIDE}"
        tiles = pairing.split_into_tiles(
            self.encoded_units(*columns, where=is_short), "word_ids"
        )
        if self.units.max_words > pairing.TILE_SIDE:
            long_units = self.encoded_units(*columns, where=f"NOT {is_short}")
            n_tasks = self._n_tasks(PAIRS_FORMED_PER_TASK)
            tiles = tiles.union(
                pairing.distribute_tiles(long_units, "word_ids", n_tasks)
            )
        return pairing.build_stripes(tiles, "id_a", nest)

    def reduce_pairs(
        self, reducer: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        """Aggregate the occurrences of each unordered pair.

        ``reducer`` receives rows of ``id_a``, ``id_b`` and the given unit columns. It is applied
        to two disjoint sets of pairs, so it must aggregate each pair independently.
        """
        n_tasks = self._n_tasks(PAIRS_COUNTED_PER_TASK)
        n_cores = get_task_slots(self.units.rows.sparkSession)
        hot_threshold = int(COMMON_SHARE * self.units.n_entries / n_cores)
        is_hot_key = F.expr(
            f"shiftright(id_a, {SERIAL_BITS}) > {hot_threshold.bit_length()}"
        )

        stripes = self._stripes(*columns)
        cold_pairs = pairing.explode_stripes(
            stripes.filter(~is_hot_key).repartition(n_tasks, "id_a"), "id_b"
        )
        hot_pairs = pairing.explode_stripes(stripes.filter(is_hot_key), "id_b")
        return reducer(cold_pairs).union(reducer(hot_pairs))

    def _count(self, pairs: DataFrame) -> DataFrame:
        counts = pairs.groupBy(*PAIR_IDS).agg(F.expr("count(*) AS n_ab"))
        return counts.filter(f"n_ab >= {self.min_count}")

    def pair_counts(self, *group_cols: str) -> DataFrame:
        """Return ``(id_a, id_b, n_ab)`` with id_a < id_b for pairs in at least ``min_count`` units.

        ``group_cols`` are non-null bigint unit columns whose values are counted separately.
        Unlike the ``by`` groups, they share one vocabulary.
        """
        stripes = self._stripes(*group_cols, nest=True)
        return tally.count_stripes(
            stripes, self.units.n_pair_occurrences, self.min_count
        )

    def pair_counts_among(self, candidates: Lookup) -> DataFrame:
        """Return :meth:`pair_counts` restricted to a lookup table of ``(id_a, id_b)``.

        If the table is small, all other pairs are filtered out map-side and are never shuffled.
        """
        if not candidates.is_small:
            return candidates.join(self.pair_counts(), PAIR_IDS, "left_semi")
        pairs = pairing.explode_stripes(self._stripes(), "id_b")
        return self._count(candidates.join(pairs, PAIR_IDS, "left_semi"))

    def pair_counts_of_peers(self, max_ratio: float) -> DataFrame:
        """Return :meth:`pair_counts`, pruning most pairs with a word count ratio over ``max_ratio``.

        The ids encode the counts to within a factor of two, so pairs are pruned before counting.
        """
        magnitude_diff = (
            f"shiftright(id_b, {SERIAL_BITS}) - shiftright(id_a, {SERIAL_BITS})"
        )
        within_ratio = f"{magnitude_diff} <= {math.ceil(math.log2(max_ratio))}"
        return self.reduce_pairs(lambda pairs: self._count(pairs.filter(within_ratio)))

    def sum_over_pairs(self, expr: str, name: str) -> DataFrame:
        """Sum ``expr``, a SQL expression in ``n_ab``, over each group's pairs as column ``name``."""
        partial_sums = (
            self.pair_counts().groupBy("id_a").agg(F.expr(f"sum({expr}) AS {name}"))
        )
        groups = self.vocabulary.select(*self.by, "word_id AS id_a")
        return (
            groups.join(partial_sums, "id_a")
            .groupBy(self.by)
            .agg(F.sum(name).alias(name))
        )

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Enrich id pairs with their group, words and word counts, ordered so word_a < word_b."""
        enriched = self.vocabulary.stored(pairs)
        for side, group_cols in (("b", []), ("a", self.by)):
            word_lookup = self.vocabulary.select(
                *group_cols,
                f"word AS word_{side}",
                f"n_word AS n_{side}",
                f"word_id AS id_{side}",
            )
            enriched = word_lookup.join_stored(enriched, f"id_{side}")
        canonical_cols = {
            f"{name}_{side}": F.expr(
                f"if(word_a < word_b, {name}_{side}, {name}_{other})"
            )
            for name in ("id", "word", "n")
            for side, other in ("ab", "ba")
        }
        return enriched.withColumns(canonical_cols)

    def marginals(self, pair_counts: DataFrame | None = None) -> DataFrame:
        """Return enriched pair counts with their group's ``n_units``, the input to every score."""
        enriched = self.describe(
            self.pair_counts() if pair_counts is None else pair_counts
        )
        if not self.by:
            return enriched.withColumn("n_units", F.expr(f"{self.units.n_units}L"))
        totals = self.units.rows.groupBy(self.by).agg(
            F.expr("count(*) AS n_units"),
            F.expr(f"sum({PAIRS_OF_UNIT}) AS n_occurrences"),
        )
        group_sizes = Lookup.of(totals, load="n_occurrences").select(
            *self.by, "n_units"
        )
        return group_sizes.join(enriched, self.by, match_nulls=self.by)
