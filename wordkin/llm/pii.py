"""PII detection and redaction using validated regex matches and a conditional random field."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.llm.batches import rebatch_by_text_size
from wordkin.llm.crf import Crf, Span
from wordkin.llm.documents import sanitized_text
from wordkin.llm.pii_patterns import PII_PATTERNS, find_pattern_spans
from wordkin.llm.sampling import draw
from wordkin.runtime.scratch import checkpoint_with_metrics

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
SLICE_BYTES = 2 << 20


def to_span_lists(spans: Sequence[Sequence[Span]]) -> pa.Array:
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    return pa.array(spans, pa.list_(pa.struct(fields)))


def learn(labelled: DataFrame, max_examples: int = 5_000) -> Crf:
    """Train a CRF on up to ``max_examples`` rows of short ``text`` and ``spans(kind, start, end)``.

    Span kinds can be arbitrary. Null or incomplete spans are ignored, and a model trained without
    any spans predicts none.
    """
    training_data, metrics = checkpoint_with_metrics(
        labelled.select(sanitized_text().alias("text"), "spans"), n="count(*)"
    )
    examples = []
    for row in draw(training_data, "text", max_examples, metrics["n"]).collect():
        spans = (
            Span(span.kind, span.start, span.end) for span in row.spans or () if span
        )
        examples.append((row.text, [span for span in spans if None not in span]))
    return Crf.fit(sorted(examples))


def merge_spans(base: list[Span], candidates: list[Span]) -> list[Span]:
    """Return ``base`` plus the ``candidates`` that do not overlap it, sorted by kind and start."""
    covered = bytearray(max((span.end for span in base), default=0))
    for span in base:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    non_overlapping = [
        span for span in candidates if not any(covered[span.start : span.end])
    ]
    ranks = {kind: rank for rank, kind in enumerate(PII_PATTERNS)}
    return sorted(
        base + non_overlapping,
        key=lambda span: (ranks.get(span.kind, len(ranks)), span),
    )


def _detect_spans(
    texts: pa.Array, model: Crf
) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, yield its pattern spans and its merged pattern and model spans."""
    for batch in rebatch_by_text_size([pa.record_batch({"text": texts})], SLICE_BYTES):
        for base, predicted in zip(
            find_pattern_spans(batch["text"]), model.spans(batch["text"])
        ):
            yield base, merge_spans(base, predicted) if predicted else base


def find_spans(docs: DataFrame, model: Crf) -> DataFrame:
    """Return ``doc_id``, ``base_spans`` (patterns only) and ``spans`` (patterns and model) per row.

    Spans are ``(kind, start, end)`` with zero-based, end-exclusive code point offsets, sorted by
    kind and start. Pattern matches take precedence over overlapping model predictions. Null and
    empty texts have no spans.
    """

    @F.arrow_udf(f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}")
    def detect_pii(texts: pa.Array) -> pa.Array:
        detections = list(_detect_spans(texts, model))
        columns = [to_span_lists([spans[i] for spans in detections]) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["base_spans", "spans"])

    return docs.select("doc_id", detect_pii(sanitized_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share one."""
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def redacted_text(model: Crf) -> Column:
    """Return the ``text`` column with PII masked. Nulls and texts without PII are unchanged."""

    @F.arrow_udf("string")
    def mask_or_null(texts: pa.Array) -> pa.Array:
        detections = (spans for _, spans in _detect_spans(texts, model))
        masked = [
            mask_spans(texts[i].as_py(), spans) if spans else None
            for i, spans in enumerate(detections)
        ]
        return pa.array(masked, pa.string())

    return F.coalesce(mask_or_null(sanitized_text()), "text")


def redact(docs: DataFrame, model: Crf) -> DataFrame:
    """Mask PII in the ``text`` column, keeping all rows and columns."""
    return docs.withColumn("text", redacted_text(model))
