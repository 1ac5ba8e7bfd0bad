"""A quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Every path from the root of a shallow boosted tree is a candidate rule. L1-regularized logistic
regression selects a few of them, and the model is evaluated as a single Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.llm.documents import let
from wordkin.llm.sampling import sample_labelled_documents
from wordkin.llm.text_statistics import FEATURES, Condition, Examples, Rule, text_counts

SHRINKAGE = 0.3
MIN_SPLIT_GAIN = 0.5
FEATURES_PER_TREE = 7
EXAMPLE_SHARE_PER_TREE = 0.7


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        terms = {"always": self.intercept} | {
            f"if {rule}": w for rule, w in self.weights.items()
        }
        return "\n".join(
            f"{weight:+.3f} {condition}" for condition, weight in terms.items()
        )

    def probability(self, counts: Column) -> Column:
        terms = [
            F.when(rule.holds(counts), w).otherwise(0.0)
            for rule, w in self.weights.items()
        ]
        log_odds = F.aggregate(
            F.array(F.lit(self.intercept), *terms),
            F.lit(0.0),
            lambda acc, term: acc + term,
        )
        return 1 / (1 + F.exp(-log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per input row. Null and empty texts have all-zero features."""
        return docs.select(
            "doc_id", let(text_counts(), self.probability).alias("score")
        )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _find_best_split(
    examples: Examples, grad_stats: np.ndarray, feature_names: Sequence[str]
) -> Condition | None:
    """Return the split with the highest gain, given each example's residual and Hessian."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + 1)

    total = grad_stats.sum(axis=0)
    best_split, best_gain = None, MIN_SPLIT_GAIN
    for name in feature_names:
        thresholds, left_sums = examples.cuts(name, grad_stats)
        gains = (
            leaf_score(left_sums) + leaf_score(total - left_sums) - leaf_score(total)
        )
        if gains.max(initial=0) > best_gain:
            best_split = Condition(name, True, float(thresholds[gains.argmax()]))
            best_gain = gains.max()
    return best_split


def _grow_tree_leaves(
    examples: Examples, grad_stats: np.ndarray, feature_names: Sequence[str], depth: int
) -> Iterator[tuple[list[Condition], float]]:
    """Grow a regression tree, and yield the path to each leaf with the leaf's Newton step."""
    split = _find_best_split(examples, grad_stats, feature_names) if depth else None
    if split is None:
        residual, hessian = grad_stats.sum(axis=0)
        yield [], residual / (hessian + 1)
        return
    for condition in (split, Condition(split.feature, False, split.threshold)):
        mask = Rule((condition,)).covers(examples)
        for path, step in _grow_tree_leaves(
            examples[mask], grad_stats[mask], feature_names, depth - 1
        ):
            yield [condition, *path], step


def generate_tree_rules(examples: Examples, n_trees: int, depth: int) -> list[Rule]:
    """Fit gradient-boosted trees and return their distinct root-to-node rules, shortest first."""
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(examples))
    rules = []
    for _ in range(n_trees):
        predicted = _logistic(log_odds)
        grad_stats = np.column_stack(
            [examples.labels - predicted, predicted * (1 - predicted)]
        )
        row_mask = rng.random(len(examples)) < EXAMPLE_SHARE_PER_TREE
        feature_names = rng.permutation(list(FEATURES))[:FEATURES_PER_TREE].tolist()
        for path, step in _grow_tree_leaves(
            examples[row_mask], grad_stats[row_mask], feature_names, depth
        ):
            log_odds += SHRINKAGE * step * Rule.of(path).covers(examples)
            rules += [Rule.of(path[: n + 1]) for n in range(len(path))]
    return sorted(dict.fromkeys(rules), key=lambda rule: len(rule.conditions))


def fit_lasso_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    steps: int = 12,
    sweeps: int = 30,
) -> np.ndarray:
    """Return the intercept and weights that minimize total log-loss plus ``penalty * sum(|w|)``.

    Each step minimizes a quadratic approximation of the loss by coordinate descent. One all-zero
    pseudo-example per class keeps the intercept finite when all labels are the same.
    """
    n_features = features.shape[1]
    packed = np.packbits(np.vstack([features, np.zeros((2, n_features), bool)]), axis=1)
    patterns, pattern_ids, counts = np.unique(
        np.pad(packed, ((0, 0), (0, 1))),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    positives = np.bincount(pattern_ids.ravel(), np.append(labels, [0, 1]))
    design = np.column_stack(
        [np.ones(len(counts)), np.unpackbits(patterns, axis=1)[:, :n_features]]
    )

    weights = np.zeros(n_features + 1)
    for _ in range(steps):
        predicted = _logistic(design @ weights)
        gradient = design.T @ (counts * predicted - positives)
        # Put a lower bound on the curvature to limit the step size for predictions near 0 or 1.
        scaled = (
            design
            * np.sqrt(counts * np.maximum(predicted * (1 - predicted), 1e-3))[:, None]
        )
        hessian = scaled.T @ scaled
        for j in list(range(n_features + 1)) * sweeps:
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - (penalty if j else 0), 0) / hessian[j, j]
            )
            if new_weight != weights[j]:
                gradient += hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
    return weights


def fit(examples: Examples, n_trees: int, depth: int, penalty: float) -> RuleEnsemble:
    rules = generate_tree_rules(examples, n_trees, depth)
    coverage = np.array([rule.covers(examples) for rule in rules], bool)
    features = coverage.reshape(len(rules), len(examples)).T
    intercept, *weights = fit_lasso_logistic(
        features, examples.labels, penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights) if abs(w) > 1e-9}
    )


def learn(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 30,
    depth: int = 3,
    sparsity: float = 0.03,
) -> RuleEnsemble:
    """Fit an ensemble to at most ``max_examples`` documents, given ``labels(doc_id, label)``.

    The L1 penalty is ``sparsity`` times the square root of the number of examples, because the
    noise it must suppress grows at that rate. With no examples, every text scores 0.5.
    """
    examples = Examples.collect(sample_labelled_documents(docs, labels, max_examples))
    return fit(examples, n_trees, depth, sparsity * len(examples) ** 0.5)
