"""Quality rules learned by sequential covering (Cohen, "Fast Effective Rule Induction", 1995).

Each rule is grown on two thirds of the examples until it covers only negative (low-quality)
documents, then pruned on the remaining third. Covered examples are removed before the next rule is
learned. The list compiles to one ``CASE WHEN`` expression, so applying it needs no Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once
from wordkin.llm.documents import let
from wordkin.llm.sampling import sample_labelled_documents
from wordkin.llm.text_statistics import FEATURES, Condition, Examples, Rule, text_counts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_REASON = "too short or too repetitive"


def fails_base_rule(counts: Column) -> Column:
    """Check whether a text is too short or too repetitive. This rule is first in every list."""
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. The first match rejects a document; documents with no match are kept."""

    rules: tuple[Rule, ...]

    def __str__(self) -> str:
        return "\n".join(f"reject if {rule}" for rule in (BASE_REASON, *self.rules))

    def reason(self, counts: Column) -> Column:
        """Return the description of the first matching rule, or null if none matches."""
        reason_expr = F.when(fails_base_rule(counts), BASE_REASON)
        for rule in self.rules:
            reason_expr = reason_expr.when(rule.holds(counts), str(rule))
        return reason_expr

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``reason`` for each row.

        Null and empty texts have counts of 0 and fail the base rule.
        """
        counts = F.col("counts")
        return docs.select(
            "doc_id", evaluate_once(text_counts()).alias("counts")
        ).select(
            "doc_id",
            "counts.*",
            fails_base_rule(counts).alias("base_failed"),
            self.reason(counts).isNull().alias("kept"),
            self.reason(counts).alias("reason"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that no rule rejects, preserving duplicates and all columns."""
        return docs.filter(let(text_counts(), self.reason).isNull())


def _negative_and_total_counts(examples: Examples) -> np.ndarray:
    return np.column_stack([1 - examples.labels, np.ones(len(examples))])


def _find_best_condition(examples: Examples) -> Condition | None:
    """Return the condition with the highest positive FOIL gain, if any; break ties by widest margin."""
    counts = _negative_and_total_counts(examples)
    totals = counts.sum(axis=0)
    scores = {}
    for feature in FEATURES:
        thresholds, counts_below = examples.cuts(feature, counts)
        for above, (n_negative, n_covered) in (
            (True, (totals - counts_below).T),
            (False, counts_below.T),
        ):
            gains = n_negative * np.log(
                np.maximum(n_negative, 1) / n_covered * totals[1] / totals[0]
            )
            if gains.max(initial=0) > 0:
                threshold = float(thresholds[gains.argmax()])
                values = examples.column(feature)
                margin = np.abs(values - threshold).min() / values.std()
                scores[Condition(feature, above, threshold)] = gains.max(), margin
    return max(scores, key=scores.get, default=None)


def _grow_rule(examples: Examples) -> list[Condition]:
    conditions = []
    while 0 < examples.labels.sum() < len(examples) and (
        condition := _find_best_condition(examples)
    ):
        conditions.append(condition)
        examples = examples[Rule((condition,)).covers(examples)]
    return conditions


def _prune_rule(conditions: list[Condition], examples: Examples) -> Rule:
    """Keep the prefix of ``conditions`` with the best held-out precision, or the shortest if tied."""

    def smoothed_precision(rule: Rule) -> float:
        n_negative, n_covered = _negative_and_total_counts(
            examples[rule.covers(examples)]
        ).sum(axis=0)
        return (n_negative + 1) / (n_covered + 2)

    prefixes = (Rule.of(conditions[: n + 1]) for n in range(len(conditions)))
    return max(prefixes, key=smoothed_precision)


def fit_sequential_covering(
    examples: Examples, min_precision: float, min_support: int, max_attempts: int = 3
) -> DecisionList:
    """Learn rules until ``max_attempts`` consecutive random splits yield no acceptable rule."""
    rng = np.random.default_rng(0)
    rules, failures = [], 0
    while failures < max_attempts:
        failures += 1
        prune_mask = rng.permutation(len(examples)) % 3 == 2
        if conditions := _grow_rule(examples[~prune_mask]):
            rule = _prune_rule(conditions, examples[prune_mask])
            is_covered = rule.covers(examples)
            n_negative, n_covered = _negative_and_total_counts(
                examples[is_covered]
            ).sum(axis=0)
            if n_negative >= max(min_support, min_precision * n_covered):
                rules.append(rule)
                examples, failures = examples[~is_covered], 0
    return DecisionList(tuple(rules))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.9,
    min_support: int = 2,
) -> DecisionList:
    """Train a decision list on up to ``max_examples`` documents; ``labels.label`` is 1 for good ones.

    Among the examples that no earlier rule covers, a rule must cover at least ``min_support``
    negatives with a precision of at least ``min_precision``. If either class is missing, the list
    has only the base rule.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    examples = Examples.collect(sample, where=lambda counts: ~fails_base_rule(counts))
    return fit_sequential_covering(examples, min_precision, min_support)
