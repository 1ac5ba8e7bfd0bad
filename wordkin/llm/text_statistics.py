"""Spark expressions for surface-level text statistics and threshold rules over them."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once
from wordkin.llm.documents import WORD_PATTERN, let, sanitized_text, split_words

SYMBOLS = "#*$%&|<>"
# Must be a power of two, because windows are built by doubling.
REPEAT_WINDOW = 8

# Features available to rules, as (numerator, denominator). A None denominator means a raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "periods_per_word": ("n_periods", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def _window_hashes(words: Column) -> Column:
    """Hash every sliding window of :data:`REPEAT_WINDOW` words."""

    def double_width(hashes: Column, width: int) -> Column:
        n = F.size(hashes) - width
        halves = F.slice(hashes, 1, n), F.slice(hashes, width + 1, n)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes = words
    for exponent in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, lambda prev, width=2**exponent: double_width(prev, width))
    return hashes


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(entries, i - 1)["hash"], F.get(entries, i + 1)["hash"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), F.get(starts, i + 1) - start
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    indexed = F.transform(
        windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    starts = let(F.sort_array(indexed), find_duplicate_starts)
    return F.when(has_duplicates, let(starts, count_covered_words)).otherwise(0)


def text_counts() -> Column:
    """Return a struct of the counts used by :data:`FEATURES`, computed from the ``text`` column.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words in
    any window that occurs more than once, including its first occurrence.
    """

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(parts["marks"], f"[^{char_class}]+", ""))

        n_repeated = let(_window_hashes(words), _count_words_in_repeated_windows)
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars(SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, n_repeated
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_punctuation": count_chars(r"\p{P}\p{S}"),
            "n_periods": count_chars("."),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_text(text: Column) -> Column:
        return F.struct(
            split_words(text).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
            # Remove lowercase letters and spaces so the text is cheap to scan repeatedly.
            F.regexp_replace(text, r"[\p{Ll} ]+", "").alias("marks"),
        )

    return let(let(sanitized_text(), split_text), compute_counts)


def feature(counts: Column, name: str) -> Column:
    """Compute the named feature from :data:`FEATURES`. A ratio is 0 if its denominator is 0."""
    numerator, denominator = FEATURES[name]
    return counts[numerator] / (
        F.greatest(counts[denominator], F.lit(1)) if denominator else 1
    )


@dataclass(frozen=True)
class Examples:
    """A labelled feature matrix with one row per example and one column per feature."""

    values: np.ndarray
    labels: np.ndarray

    @classmethod
    def collect(
        cls,
        sample: DataFrame,
        where: Callable[[Column], Column] = lambda counts: F.lit(True),
    ) -> Examples:
        """Collect the features of a bounded ``(text, label)`` sample to the driver.

        Rows are sorted so that their order does not depend on partitioning.
        """
        counts = F.col("counts")
        counts_df = sample.select(
            "label", evaluate_once(text_counts()).alias("counts")
        ).filter(where(counts))
        rows = counts_df.select(
            *(feature(counts, name) for name in FEATURES), "label"
        ).collect()
        matrix = np.array(sorted(rows), float).reshape(len(rows), len(FEATURES) + 1)
        return cls(matrix[:, :-1], matrix[:, -1])

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, rows: np.ndarray) -> Examples:
        return Examples(self.values[rows], self.labels[rows])

    def column(self, name: str) -> np.ndarray:
        return self.values[:, list(FEATURES).index(name)]

    def cuts(self, name: str, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's midpoint split thresholds and the sum of ``stats`` below each."""
        order = np.argsort(self.column(name), kind="stable")
        sorted_values = self.column(name)[order]
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        return (sorted_values[splits] + sorted_values[splits + 1]) / 2, np.cumsum(
            stats[order], axis=0
        )[splits]


@dataclass(frozen=True, order=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def test(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    @classmethod
    def of(cls, conditions: Iterable[Condition]) -> Rule:
        """Build a rule, dropping conditions that are implied by others."""
        loosest_first = sorted(
            conditions, key=lambda c: c.threshold if c.above else -c.threshold
        )
        return cls(
            tuple(sorted({(c.feature, c.above): c for c in loosest_first}.values()))
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def covers(self, examples: Examples) -> np.ndarray:
        masks = (c.test(examples.column(c.feature)) for c in self.conditions)
        return reduce(operator.and_, masks, np.ones(len(examples), bool))

    def holds(self, counts: Column) -> Column:
        return reduce(
            operator.and_, (c.test(feature(counts, c.feature)) for c in self.conditions)
        )
