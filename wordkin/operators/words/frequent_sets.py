"""Frequent itemset mining for words that co-occur in a unit."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup
from wordkin.operators.words.index import CheckpointedUnits, WordIndex
from wordkin.runtime.scratch import checkpoint
from wordkin.runtime.session import estimate_task_count

ENTRIES_PER_TASK = 500_000


def _index_frequent_words(
    word_sets: DataFrame, min_share: float, min_count: int
) -> WordIndex:
    units = CheckpointedUnits.of(word_sets.select("words"))
    min_support = math.ceil(Fraction(str(min_share)) * units.n_units)
    return WordIndex(units, min_count=max(min_count, min_support))


def frequent_pairs(word_sets: DataFrame, min_share: float) -> DataFrame:
    """Return ``(word_a, word_b, n_ab, n_units)`` for pairs in at least ``min_share`` of the units.

    Both words of a frequent pair must also be frequent, and at most (mean unit length) /
    ``min_share`` words can qualify. Only their pairs are counted, so the number of counters does
    not grow with the corpus and the counts remain exact.
    """
    marginals = _index_frequent_words(word_sets, min_share, min_count=1).marginals()
    return marginals.select("word_a", "word_b", "n_ab", "n_units")


def _id_columns(size: int) -> list[str]:
    return [f"id_{position}" for position in range(size)]


def _extend(occurrences: DataFrame, size: int) -> DataFrame:
    """Extend each occurrence to ``size`` words, emitting one row per word in ``later``."""
    *prefix_cols, new_col = _id_columns(size)
    return occurrences.selectExpr(
        "*", f"posexplode(later) AS (position, {new_col})"
    ).selectExpr(
        *prefix_cols,
        new_col,
        "unit_id",
        "copies",
        "slice(later, position + 2, size(later)) AS later",
    )


def _repartition_and_extend(
    occurrences: DataFrame, size: int, n_tasks: int
) -> DataFrame:
    """Repartition before :func:`_extend` so that each unit's expansion is spread across tasks."""
    return _extend(
        occurrences.repartition(n_tasks, "unit_id", *_id_columns(size - 1)), size
    )


def _filter_by_itemsets(
    itemsets: Lookup, occurrences: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep the occurrences whose word ids in ``columns`` match one of ``itemsets``."""
    key_exprs = (
        f"{id_col} AS {column}"
        for id_col, column in zip(_id_columns(len(columns)), columns)
    )
    return itemsets.select(*key_exprs).join(occurrences, columns, "left_semi")


def _iter_frequent_itemsets(
    index: WordIndex, max_size: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each size from 2 up and its frequent itemsets, as ascending ids with ``n_units``."""
    distinct_sets = (
        index.encoded_units().groupBy("word_ids").count().toDF("later", "copies")
    )
    n_tasks = estimate_task_count(
        distinct_sets.sparkSession, index.units.n_entries, ENTRIES_PER_TASK
    )
    repartitioned = distinct_sets.repartition(n_tasks)
    units = checkpoint(
        repartitioned.withColumn("unit_id", F.monotonically_increasing_id())
    )
    occurrences = _repartition_and_extend(_extend(units, 1), 2, n_tasks)
    itemsets = Lookup.of(
        index.pair_counts().toDF(*_id_columns(2), "n_units"), load="n_units"
    )
    yield 2, itemsets.table

    for size in range(3, max_size + 1):
        *prefix_cols, new_col = _id_columns(size)
        occurrences = _repartition_and_extend(
            _filter_by_itemsets(itemsets, occurrences, prefix_cols), size, n_tasks
        )
        for subset_cols in combinations(prefix_cols, size - 2):
            occurrences = _filter_by_itemsets(
                itemsets, occurrences, [*subset_cols, new_col]
            )
        support_counts = occurrences.groupBy(_id_columns(size)).agg(
            F.expr("sum(copies) AS n_units")
        )
        itemsets = Lookup.of(
            support_counts.filter(f"n_units >= {index.min_count}"), load="n_units"
        )
        yield size, itemsets.table


def frequent_word_sets(
    word_sets: DataFrame, sizes: Sequence[int], min_share: float, min_count: int
) -> DataFrame:
    """Return ``(words, n_units)`` for frequent itemsets of the given sizes (2 or more).

    Uses Apriori (Agrawal and Srikant, 1994): itemsets grow by one word per pass and are counted
    only if all their subsets are frequent. FP-growth is not used because it cannot limit itemset
    size, so it would enumerate every subset of a long sentence that is repeated often enough.
    """
    index = _index_frequent_words(word_sets, min_share, min_count)

    def decode_itemsets(size: int, itemsets: DataFrame) -> DataFrame:
        for column in _id_columns(size):
            words = index.vocabulary.select(
                f"word_id AS {column}", f"word AS word_{column}"
            )
            itemsets = words.join(itemsets, column)
        word_cols_sql = ", ".join(f"word_{column}" for column in _id_columns(size))
        return itemsets.selectExpr(
            f"sort_array(array({word_cols_sql})) AS words", "n_units"
        )

    levels = (
        decode_itemsets(*level)
        for level in _iter_frequent_itemsets(index, max(sizes))
        if level[0] in sizes
    )
    return reduce(DataFrame.union, levels)
