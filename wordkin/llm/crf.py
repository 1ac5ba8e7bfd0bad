"""A linear-chain conditional random field over word shapes (Lafferty et al., 2001).

Each line is a sequence of words with BIO (begin, inside, outside) tags. A word's features come only
from its own shape and those of its neighbors, so the model stores no raw training values. The
recursions are vectorized across all lines in a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordkin.llm.batches import (
    TokenizedTexts,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lengths_to_positions,
)
from wordkin.llm.documents import WORD_PATTERN

# Tag 0 is outside. Tags 2k + 1 and 2k + 2 begin and continue a span of the k-th kind.
OUTSIDE_TAG = 0
NEIGHBOR_OFFSETS = (-1, 0, 1)
LINE_BOUNDARY = " "

# Matches a span or word without its surrounding punctuation.
TOKEN_CORE_PATTERN = re.compile(r"(?:[+(](?=[0-9]))?[^\W_](?:.*[^\W_])?", re.DOTALL)


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def to_word_shapes(texts: pa.Array) -> pa.Array:
    """Replace each digit with ``9`` and each run of letters, in any script, with ``a``."""
    byte_classes = np.arange(256, dtype=np.uint8)
    byte_classes[[code for code in range(256) if code > 127 or chr(code).isalpha()]] = (
        ord("a")
    )
    byte_classes[ord("0") : ord("9")] = ord("9")
    content = b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
    shape_bytes = np.frombuffer(content.translate(byte_classes.tobytes()), np.uint8)
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())

    is_letter = shape_bytes == ord("a")
    keep_mask = np.ones(len(shape_bytes) + 1, bool)
    keep_mask[1:-1] = ~(is_letter[1:] & is_letter[:-1])
    keep_mask[offsets] = True
    keep_indices = np.flatnonzero(keep_mask[:-1])
    buffers = (
        np.searchsorted(keep_indices, offsets).astype(np.int32),
        shape_bytes[keep_indices],
    )
    return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def shape_features(shape: str) -> tuple[str, ...]:
    """Extract features from fine to coarse, so unseen shapes can back off to coarser ones."""
    core = match[0] if (match := TOKEN_CORE_PATTERN.search(shape)) else ""
    return (
        f"shape {shape}",
        f"core {core}",
        f"short {re.sub('9+', '9', core)}",
        f"outline {re.sub('[a9]+', 'x', core)}",
        f"digits {min(shape.count('9'), 20)}",
        f"classes {''.join(sorted(set(core)))}",
        f"inner-at {'@' in core}",
    )


@dataclass(frozen=True)
class Lattice:
    """A batch of lines as packed sequences, ordered by word position and then by line length.

    ``steps[t]`` is the slice of the words at position ``t``. Longer lines come first, so the lines
    at each step are a prefix of the lines at the previous step.
    """

    shapes: list[str]
    neighbors: np.ndarray
    steps: list[slice]
    slots: np.ndarray
    words_per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lattice:
        lines = pc.split_pattern(to_word_shapes(texts), "\n")
        words = TokenizedTexts.of(lines.flatten())
        positions = lengths_to_positions(words.lengths)
        line_ids = lengths_to_segment_ids(words.lengths)
        ranks = np.argsort(np.argsort(-words.lengths, kind="stable"))
        step_offsets = lengths_to_offsets(np.bincount(positions))
        slots = step_offsets[positions] + ranks[line_ids]

        neighbors = np.empty((len(NEIGHBOR_OFFSETS), len(slots)), np.int32)
        for row, shift in zip(neighbors, NEIGHBOR_OFFSETS):
            in_line = (positions + shift >= 0) & (
                positions + shift < words.lengths[line_ids]
            )
            row[slots] = np.where(
                in_line, np.roll(words.codes, -shift), len(words.vocabulary)
            )
        steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        words_per_text = np.diff(
            lengths_to_offsets(words.lengths)[lengths_to_offsets(list_lengths(lines))]
        )
        return cls(
            [*words.vocabulary.to_pylist(), LINE_BOUNDARY],
            neighbors,
            steps,
            slots,
            words_per_text,
        )

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous words, current words) slices for each step after the first."""
        return [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in pairwise(self.steps)
        ]


def viterbi(
    lattice: Lattice, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode each line's best tag sequence. ``scores`` has a row per tag and is modified in place."""
    links = lattice.links()
    for prev, step in links:
        scores[:, step] += (scores[:, None, prev] + transitions[:, :, None]).max(axis=0)
    tags = scores.argmax(axis=0)
    for prev, step in reversed(links):
        tags[prev] = (scores[:, prev] + transitions[:, tags[step]]).argmax(axis=0)
    return tags


def forward_backward(
    lattice: Lattice, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal tag probabilities and the expected transition counts."""
    emissions = np.exp(scores - scores.max(axis=0), dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = emissions / emissions.sum(axis=0)
    backward = np.ones_like(emissions)
    for prev, step in lattice.links():
        incoming = exp_transitions.T @ forward[:, prev]
        emissions[:, step] /= (incoming * emissions[:, step]).sum(axis=0)
        forward[:, step] = incoming * emissions[:, step]
    transition_counts = np.zeros_like(exp_transitions)
    for prev, step in reversed(lattice.links()):
        weighted_backward = emissions[:, step] * backward[:, step]
        backward[:, prev] = exp_transitions @ weighted_backward
        transition_counts += exp_transitions * (forward[:, prev] @ weighted_backward.T)
    return forward * backward, transition_counts


def _spans_to_tags(
    text: str, spans: Sequence[Span], kinds: Sequence[str]
) -> Iterator[int]:
    prev_span = None
    for word in re.finditer(WORD_PATTERN, text):
        span = next(
            (s for s in spans if s.start < word.end() and word.start() < s.end), None
        )
        yield (
            OUTSIDE_TAG
            if span is None
            else 2 * kinds.index(span.kind) + 1 + (span == prev_span)
        )
        prev_span = span


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[neighbor, tag, feature]`` and tag ``transitions``.

    The last feature index is reserved for unknown features.
    """

    kinds: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        n_iterations: int = 60,
        learning_rate: float = 0.5,
        l2: float = 0.3,
    ) -> Crf:
        """Maximize the L2-regularized likelihood of labelled texts using RMSProp with linear decay."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        n_tags = 2 * len(kinds) + 1
        lattice = Lattice.of(pa.array([text for text, _ in examples], pa.string()))
        feature_names = sorted(
            {name for shape in lattice.shapes for name in shape_features(shape)}
        )
        model = cls(
            kinds,
            {name: index for index, name in enumerate(feature_names)},
            np.zeros(
                (len(NEIGHBOR_OFFSETS), n_tags, len(feature_names) + 1), np.float32
            ),
            np.zeros((n_tags, n_tags), np.float32),
        )
        targets = np.zeros((n_tags, len(lattice.slots)))
        tags = [
            tag
            for text, spans in examples
            for tag in _spans_to_tags(text, spans, kinds)
        ]
        targets[np.array(tags, int), lattice.slots] = 1

        parameters = model.weights, model.transitions
        accumulators = [np.full_like(param, 1.0) for param in parameters]
        features = model._features_of(lattice)
        for step_size in np.linspace(learning_rate, 0, n_iterations, endpoint=False):
            gradients = model._gradients(lattice, features, targets)
            for param, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient += l2 * param
                accumulator *= 0.8
                accumulator += gradient**2
                param -= step_size * gradient / np.sqrt(accumulator + 1)
        return model

    def _features_of(self, lattice: Lattice) -> np.ndarray:
        return np.array(
            [
                [self.features.get(name, -1) for name in shape_features(s)]
                for s in lattice.shapes
            ]
        )

    def _scores(self, lattice: Lattice, features: np.ndarray) -> np.ndarray:
        shape_scores = self.weights[:, :, features].sum(axis=3)
        return sum(
            table.take(codes, axis=1)
            for table, codes in zip(shape_scores, lattice.neighbors)
        )

    def _gradients(
        self, lattice: Lattice, features: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients (expected minus observed counts)."""
        marginals, transition_grad = forward_backward(
            lattice, self._scores(lattice, features), self.transitions
        )
        for prev, step in lattice.links():
            transition_grad -= targets[:, prev] @ targets[:, step].T
        weight_grad = np.zeros(self.weights.shape)
        for neighbor_grad, codes in zip(weight_grad, lattice.neighbors):
            for row, residuals in zip(neighbor_grad, marginals - targets):
                np.add.at(
                    row, features, np.bincount(codes, residuals, len(features))[:, None]
                )
        return weight_grad, transition_grad

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans in each text from its most probable tag sequence."""
        lattice = Lattice.of(texts)
        scores = self._scores(lattice, self._features_of(lattice))
        tags = viterbi(lattice, scores, self.transitions)[lattice.slots]
        tags_per_text = (
            tags[start:end]
            for start, end in pairwise(lengths_to_offsets(lattice.words_per_text))
        )
        return [
            self._read_spans(texts[i].as_py(), text_tags) if text_tags.any() else []
            for i, text_tags in enumerate(tags_per_text)
        ]

    def _read_spans(self, text: str, tags: np.ndarray) -> list[Span]:
        word_offsets = [word.span() for word in re.finditer(WORD_PATTERN, text)]
        spans: list[Span] = []
        for i in np.flatnonzero(tags):
            kind_index, is_inside = divmod(tags[i] - 1, 2)
            follows_same_kind = i > 0 and (tags[i - 1] - 1) // 2 == kind_index
            start = (
                spans.pop().start
                if is_inside and follows_same_kind
                else word_offsets[i][0]
            )
            spans.append(Span(self.kinds[kind_index], start, word_offsets[i][1]))
        core_matches = (
            (span.kind, TOKEN_CORE_PATTERN.search(text, span.start, span.end))
            for span in spans
        )
        return [Span(kind, *match.span()) for kind, match in core_matches if match]
