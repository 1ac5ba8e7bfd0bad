"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are a text's hashed unigrams, bigrams and 1-skip bigrams. Each feature has its own learning
rate, and the L1 penalty keeps most weights at exactly zero, so the model is small enough to
broadcast. Feature shards are counted in parallel, each over all examples, and a single learner then
trains on the selected features. The model does not depend on the number of shards.
"""

from __future__ import annotations

import math
import string
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm.batches import (
    TokenizedTexts,
    flatten_lists,
    hash_strings,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    splitmix64,
    rebatch_by_text_size,
    to_list_array,
)
from wordkin.llm.documents import sanitized_text
from wordkin.llm.sampling import sample_labelled_documents
from wordkin.operators.lookup import BROADCAST_SETTING, Lookup, broadcast_budget
from wordkin.runtime.scratch import checkpoint_with_metrics

# Offsets of an n-gram's remaining words from its first: unigram, bigram and skip-gram.
GRAMS = ((), (1,), (2,))
# A word's prefix is also a feature, acting as a stem shared by its inflected forms.
STEM_LENGTH = 6
FEATURE_BITS = 32
INTERCEPT = -1
# Features with a lower document frequency are dropped.
MIN_DOCUMENTS = 3

SLICE_BYTES = 1 << 20
SHARD_BYTES = 16 << 20
SIEVE_SIZE = 1 << 20

DEALT_SCHEMA = "example long, label int, shard long, features array<int>"
TELLING_SCHEMA = f"{DEALT_SCHEMA}, values array<double>"


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters for FTRL-proximal training.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    Training runs for ``epochs`` passes, or more if needed to reach ``min_updates``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.0
    epochs: int = 4
    min_updates: int = 10_000

    def fit(
        self, rows: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Fit weights to rows of distinct feature indices, given each feature's fixed value.

        Every row starts with feature 0, the intercept. The other weights are regularized and
        non-negative, so that harmless text cannot offset toxic content.
        """
        z = np.zeros(len(values))
        grad_sq_sums = np.zeros(len(values))

        def compute_weights(active_z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
            thresholded = np.maximum(-active_z - self.l1, 0)
            thresholded[0] = -active_z[0]
            return thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)

        rng = np.random.default_rng(0)
        for _ in range(max(self.epochs, math.ceil(self.min_updates / len(rows)))):
            for i in rng.permutation(len(rows)):
                active = rows[i]
                active_z, grad_sq, active_values = (
                    z[active],
                    grad_sq_sums[active],
                    values[active],
                )
                grad_norm = np.sqrt(grad_sq)
                weights = compute_weights(active_z, grad_norm)
                gradient = (
                    _logistic(weights @ active_values) - labels[i]
                ) * active_values
                grad_sq += gradient**2
                grad_sq_sums[active] = grad_sq
                z[active] = (
                    active_z
                    + gradient
                    - (np.sqrt(grad_sq) - grad_norm) / self.alpha * weights
                )
        return compute_weights(z, np.sqrt(grad_sq_sums))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def hash_ngrams(texts: pa.Array) -> np.ndarray:
    """Hash the n-grams of each text, packed as ``row << FEATURE_BITS | feature``.

    Words are lowercased and stripped of surrounding punctuation.
    """
    words = TokenizedTexts.of(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    hashes = hash_strings(normalized)[words.codes]
    rows = lengths_to_segment_ids(words.lengths)
    stems = hash_strings(pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH))[
        words.codes
    ]
    packed = [rows << FEATURE_BITS | stems.astype(np.uint32)]
    for ngram_type, offsets in enumerate(GRAMS):
        n = max(len(rows) - max(offsets, default=0), 0)
        ngrams = hashes[:n] + np.uint64(ngram_type)
        for offset in offsets:
            ngrams = splitmix64(ngrams) + hashes[offset : offset + n]
        features = (ngrams >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        packed.append(
            (rows[:n] << FEATURE_BITS | features)[rows[:n] == rows[len(rows) - n :]]
        )
    return np.concatenate(packed)


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature of each distinct n-gram, in sorted order."""
    sorted_ngrams = np.sort(ngrams)
    distinct = sorted_ngrams[np.diff(sorted_ngrams, prepend=-1) != 0]
    return distinct >> FEATURE_BITS, distinct.astype(np.uint32)


def compute_feature_scores(
    doc_features: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features predictive of label 1 and their scores (after Wang and Manning, 2012).

    A feature's score is its log odds ratio minus that ratio's standard error. If all scores were 1,
    a text's hundreds of common words would dilute the gradient of its few informative ones.
    """
    features, doc_freq = np.unique(np.concatenate(doc_features), return_counts=True)
    features = features[doc_freq >= MIN_DOCUMENTS]
    doc_freq = doc_freq[doc_freq >= MIN_DOCUMENTS]
    pos_features = np.sort(
        np.concatenate([features[:0], *compress(doc_features, labels)])
    )
    pos_freq = np.searchsorted(pos_features, features, side="right") - np.searchsorted(
        pos_features, features
    )
    prior = (labels.sum() + 1) / (len(labels) + 2)
    smoothed_pos = pos_freq + prior
    smoothed_neg = doc_freq - pos_freq + 1 - prior
    scores = np.log(smoothed_pos / smoothed_neg * (1 - prior) / prior)
    scores -= (doc_freq * prior * (1 - prior)) ** -0.5
    return features[scores > 0], scores[scores > 0]


def _shard_features(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition each example's features, emitting one row per example and shard."""
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        rows, features = _deduplicate_ngrams(hash_ngrams(batch["text"]))
        output_rows = rows * n_shards + (
            features.astype(np.int64) * n_shards >> FEATURE_BITS
        )
        lengths = np.bincount(output_rows, minlength=len(batch) * n_shards)
        source_rows, shards = np.divmod(np.arange(len(lengths)), n_shards)
        yield pa.record_batch(
            {
                "example": batch["example"].take(source_rows),
                "label": batch["label"].take(source_rows),
                "shard": shards,
                "features": to_list_array(features.view(np.int32), lengths),
            }
        )


def _select_informative_features(shard: pa.Table) -> pa.Table:
    """Keep only positively scored features in a shard's rows, and append a row with the scores."""
    all_features = flatten_lists(shard["features"]).view(np.uint32)
    lengths = list_lengths(shard["features"])
    offsets = lengths_to_offsets(lengths)
    features, scores = compute_feature_scores(
        np.split(all_features, offsets[1:-1]), shard["label"].to_numpy()
    )
    is_selected = np.isin(all_features, features)
    selected = to_list_array(
        all_features[is_selected].view(np.int32),
        np.diff(lengths_to_offsets(is_selected)[offsets]),
    )
    score_row = {
        "shard": shard["shard"][:1],
        "features": [features.view(np.int32)],
        "values": [scores],
    }
    tables = shard.drop_columns("features").append_column(
        "features", selected
    ), pa.table(score_row)
    return pa.concat_tables(tables, promote_options="default")


def _fit(
    batches: Iterator[pa.RecordBatch], learner: FtrlParams
) -> Iterator[pa.RecordBatch]:
    """Train on all rows from :func:`_select_informative_features` and yield the non-zero weights.

    The input must be sorted by example and shard. Examples are spilled to a temporary file and
    reread each epoch, so they need not fit in memory.
    """
    features = [[INTERCEPT]]
    values = [[1.0]]
    labels = []
    starts = []
    size = 0
    with tempfile.TemporaryFile() as spill_file:
        for batch in batches:
            score_rows = batch.filter(batch["example"].is_null())
            features.append(flatten_lists(score_rows["features"]).view(np.uint32))
            values.append(flatten_lists(score_rows["values"]))

            example_rows = batch.filter(batch["example"].is_valid())
            is_first_shard = example_rows["shard"].to_numpy() == 0
            offsets = lengths_to_offsets(list_lengths(example_rows["features"]))[:-1][
                is_first_shard
            ]
            labels.append(example_rows["label"].to_numpy()[is_first_shard])
            starts.append(size + offsets + np.arange(len(offsets)))
            with_intercepts = np.insert(
                flatten_lists(example_rows["features"]), offsets, 0
            )
            spill_file.write(with_intercepts.tobytes())
            size += len(with_intercepts)
        if not size:
            return
        spill_file.flush()
        features, values, labels, starts = map(
            np.concatenate, (features, values, labels, starts)
        )
        rows = np.split(np.asarray(np.memmap(spill_file, np.uint32)), starts[1:])
        for row in rows:
            row[1:] = np.searchsorted(features, row[1:])
        weights = values * learner.fit(rows, labels, values)
    yield pa.record_batch(
        {"feature": features[weights != 0], "weight": weights[weights != 0]}
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model with sorted, hashed ``features`` and their non-zero ``weights``."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        # Few n-grams have a weight, so a bitmap of their low bits filters out nearly all the rest.
        bitmap = np.zeros(SIEVE_SIZE, bool)
        bitmap[self.features % SIEVE_SIZE] = True
        ngrams = hash_ngrams(texts)
        rows, features = _deduplicate_ngrams(ngrams[bitmap[ngrams & (SIEVE_SIZE - 1)]])
        indices = np.searchsorted(self.features, features, side="right") - 1
        weights = self.weights[indices] * (self.features[indices] == features)
        return _logistic(self.intercept + np.bincount(rows, weights, len(texts)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per input row. Null and empty texts use only the intercept."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = ToxicityModel(**broadcast_model.value)
            for batch in rebatch_by_text_size(batches, SLICE_BYTES):
                scores = model.probabilities(batch["text"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        texts = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        return texts.mapInArrow(score_batches, "doc_id long, score double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    learner: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Fit a model to at most ``max_examples`` documents, given ``labels(doc_id, label)``.

    Examples are deduplicated by text and label. With no examples, every text scores 0.5.
    """
    # Assign example IDs in text order so that training does not depend on partitioning.
    # Spark collects sampled keys to choose range boundaries, so use only a text prefix as the key.
    sorted_examples = (
        sample_labelled_documents(docs, labels, max_examples)
        .distinct()
        .repartitionByRange(F.substring("text", 1, 100))
        .sortWithinPartitions("text", "label")
    )
    examples, metrics = checkpoint_with_metrics(
        sorted_examples.withColumn("example", F.monotonically_increasing_id()),
        n_bytes="coalesce(sum(octet_length(text)), 0)",
    )
    n_shards = metrics["n_bytes"] // SHARD_BYTES + 1
    weight_lookup = Lookup.of(
        examples.mapInArrow(partial(_shard_features, n_shards=n_shards), DEALT_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_select_informative_features, TELLING_SCHEMA)
        .repartition(1)
        .sortWithinPartitions("example", "shard")
        .mapInArrow(partial(_fit, learner=learner), "feature long, weight double")
    )
    if weight_lookup.n_bytes > broadcast_budget(docs.sparkSession):
        raise ValueError(
            f"{weight_lookup.n_rows} weights are too many; raise l1 or {BROADCAST_SETTING}"
        )
    weights = dict(sorted(weight_lookup.table.collect()))
    intercept = weights.pop(INTERCEPT, 0.0)
    return ToxicityModel(
        intercept, np.array([*weights], np.int64), np.array([*weights.values()])
    )
