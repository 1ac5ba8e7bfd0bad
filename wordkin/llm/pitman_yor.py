"""A hierarchical Pitman-Yor bigram model (Teh, 2006) with a parallel Gibbs sampler.

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the tokens that follow it. Each table adds one customer to a shared parent restaurant, whose
base distribution is uniform over the vocabulary plus one out-of-vocabulary word.

Resampling one customer at a time would be inherently sequential. Instead, each sweep first samples
an auxiliary variable per restaurant (``openness``) and a parent weight per word (``popularity``).
Given these, different bigrams are conditionally independent and are resampled in parallel. Because
the draws are reproducible (:mod:`wordkin.llm.seating`), a sweep stores only two counts per word:
the customers that joined an existing table with that word as context, and those that did so with it
as the next word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wordkin.llm import seating
from wordkin.llm.batches import splitmix64


@dataclass(frozen=True)
class Prior:
    """Discount and strength hyperparameters for the context and parent restaurants."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie strictly between 0 and 1")
        if min(self.strength, self.parent_strength) <= 0:
            raise ValueError("strengths must be positive")


def bigram_keys(
    words: np.ndarray, context_idx: np.ndarray, word_idx: np.ndarray
) -> np.ndarray:
    """Return hash keys for bigrams given as indices into the hashed ``words``."""
    return splitmix64(words)[context_idx] + words[word_idx]


@dataclass(frozen=True)
class Counts:
    """A set of hashed words and their bigrams, with their frequencies in the training data.

    ``bigrams`` has one row of contexts and one row of next words, both as indices into ``words``.
    """

    words: np.ndarray
    of_words: np.ndarray
    bigrams: np.ndarray
    of_bigrams: np.ndarray

    def repeated(self) -> tuple[np.ndarray, np.ndarray, Counts]:
        """Return the indices and counts of the words and bigrams that occur more than once.

        Only these have more than one possible seating arrangement.
        """
        is_repeated = self.of_words > 1
        bigram_idx = np.flatnonzero(self.of_bigrams > 1)
        word_idx = np.flatnonzero(is_repeated)
        index_map = np.cumsum(is_repeated) - 1
        reindexed = index_map[self.bigrams.take(bigram_idx, axis=1)]
        subset = Counts(
            self.words[word_idx],
            self.of_words[word_idx],
            reindexed,
            self.of_bigrams[bigram_idx],
        )
        return word_idx, bigram_idx, subset


@dataclass(frozen=True)
class Sweep:
    """The random draws of one Gibbs sweep and their totals over the vocabulary.

    Methods take the sweep's initial seating as ``state``: two rows of per-word counts of customers
    that joined an existing table, by context and by next word.
    """

    prior: Prior
    number: int
    n_words: int
    parent_appeal: float
    total_popularity: float = 1.0
    parent_customers: int = 0
    parent_tables: int = 0

    def _keys(self, hashes: np.ndarray, stream_id: int) -> np.ndarray:
        return splitmix64(
            hashes.view(np.uint64) + np.uint64(4 * self.number + stream_id)
        )

    def seat_parent(self, words: np.ndarray, customers: np.ndarray) -> np.ndarray:
        new_table_weight = np.full(len(words), self.parent_appeal)
        discount = self.prior.parent_discount
        return seating.sample_table_counts(
            customers, new_table_weight, discount, self._keys(words, 0)
        )

    def popularity(self, words: np.ndarray, customers: np.ndarray) -> np.ndarray:
        """Sample unnormalized parent word weights, using the mean weight for unoccupied tables."""
        shapes = customers - self.prior.parent_discount * self.seat_parent(
            words, customers
        )
        return (
            seating.sample_gamma(np.maximum(shapes, 1e-3), self._keys(words, 1))
            + self.parent_appeal
        )

    def openness(self, words: np.ndarray, tables: np.ndarray) -> np.ndarray:
        shapes = self.prior.strength / self.prior.discount + tables
        return self.prior.discount * seating.sample_gamma(shapes, self._keys(words, 2))

    def reseat(self, counts: Counts, state: np.ndarray) -> np.ndarray:
        """Resample each bigram's table count for the start of the next sweep."""
        (context_idx, word_idx), words = counts.bigrams, counts.words
        context_tables, parent_customers = counts.of_words - state
        parent_probs = self.popularity(words, parent_customers) / self.total_popularity
        new_table_weight = (
            self.openness(words, context_tables)[context_idx] * parent_probs[word_idx]
        )
        keys = self._keys(bigram_keys(words, context_idx, word_idx), 3)
        return seating.sample_table_counts(
            counts.of_bigrams, new_table_weight, self.prior.discount, keys
        )

    def backed_off(self, counts: Counts, state: np.ndarray) -> np.ndarray:
        """Return each bigram's backoff mass: the weight of a new table for its word and context."""
        (context_idx, word_idx), prior = counts.bigrams, self.prior
        context_tables, customers = counts.of_words - state
        discounted = customers - prior.parent_discount * self.seat_parent(
            counts.words, customers
        )
        base_mass = prior.parent_strength + prior.parent_discount * self.parent_tables
        parent_probs = (discounted + base_mass / (self.n_words + 1)) / (
            prior.parent_strength + self.parent_customers
        )
        return (prior.strength + prior.discount * context_tables)[
            context_idx
        ] * parent_probs[word_idx]


def mean_prediction(
    counts: Counts, sweeps: list[Sweep], states: np.ndarray
) -> np.ndarray:
    """Return ``P(word | context)`` for each bigram, averaged over ``sweeps[1:]``.

    Each sweep's initial table counts are recomputed by replaying the previous sweep's draws.
    """
    prior = sweeps[0].prior
    n_samples = len(sweeps) - 1
    word_idx, bigram_idx, subset = counts.repeated()
    table_samples = (
        sweep.reseat(subset, state[:, word_idx])
        for sweep, state in zip(sweeps[:-1], states)
    )
    tables = counts.of_bigrams.astype(float)
    tables[bigram_idx] = sum(table_samples) / n_samples
    backoff_mass = sum(
        sweep.backed_off(counts, state) for sweep, state in zip(sweeps[1:], states[1:])
    )
    normalizer = (prior.strength + counts.of_words)[counts.bigrams[0]]
    return (
        counts.of_bigrams - prior.discount * tables + backoff_mass / n_samples
    ) / normalizer
