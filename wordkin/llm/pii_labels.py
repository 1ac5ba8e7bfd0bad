"""Synthetic training data for bootstrapping the PII model on unlabelled corpora.

Short excerpts from the corpus provide the context. One generated value is inserted into each:
either PII in one of several formats, or a similar-looking non-PII value as a hard negative.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm.crf import Span
from wordkin.llm.documents import sanitized_text
from wordkin.llm.pii import SPANS_SCHEMA, to_span_lists, merge_spans
from wordkin.llm.pii_patterns import find_pattern_spans
from wordkin.llm.sampling import draw

# Template placeholders: # is a digit, N is a number below 256 and W is a word.
PII_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.W@W.W",
        "W.##@W#.W.W",
        "W_W#@W-W.W",
        "W[at]W[dot]W",
        "W [at] W [dot] W",
    ),
    "ip": ("N.N.N.N", "N.N.N.N:####", "N[.]N[.]N[.]N"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### ### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
}
NON_PII_TEMPLATES = (
    *(
        "#",
        "N",
        "####",
        "#####",
        "######",
        "N N",
        "#### N",
        "N-N",
        "####-####",
        "(N)",
        "(####)",
    ),
    *(
        "#.#",
        "N.##",
        "#.#.#",
        "W #.N.#",
        "N,###",
        "#,###,###",
        "$N.##",
        "N%",
        "+N",
        "-N",
        "N W",
    ),
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "##:##",
        "##:##:##",
        "###-#-##-######-#",
    ),
    *(
        "W.W",
        "W.W.W",
        "W://W.W/W",
        "@W",
        "W @ W",
        "[W]",
        "(W)",
        "[N]",
        "W=W#W##",
        "W##W#W",
        "W_W",
    ),
    *(
        "W!!",
        "W***",
        "W | W",
        "W = W",
        "W - W",
        "W's",
        '"W"',
        "W-W",
        "W...",
        "W:",
        "W?",
    ),
)
EXCERPT_CHARS = 80


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=5)),
    }
    return re.sub("[#NW]", lambda match: generators[match[0]](), template)


def _generate_example(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    whole_words = excerpt.split(" ")[1:-1]
    insert_at = rng.randint(0, len(whole_words))
    kind = rng.choice([*PII_TEMPLATES, *[None] * len(PII_TEMPLATES)])
    value = _fill_template(rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)), rng)
    prefix = " ".join([*whole_words[:insert_at], ""])
    suffix = " ".join([rng.choice(("", "", "", ".", ",")), *whole_words[insert_at:]])
    spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return prefix + value + suffix, spans


def _generate_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = [
            _generate_example(row["excerpt"], random.Random(row["seed"]))
            for row in batch.to_pylist()
        ]
        texts = pa.array([text for text, _ in examples], pa.string())
        spans = [
            merge_spans(inserted, detected)
            for (_, inserted), detected in zip(examples, find_pattern_spans(texts))
        ]
        yield pa.record_batch({"text": texts, "spans": to_span_lists(spans)})


def generate_synthetic_labels(docs: DataFrame, n_examples: int = 3_000) -> DataFrame:
    """Generate about ``n_examples`` rows of ``(text, spans)``, or none if ``docs`` is empty."""
    n_docs = docs.count()
    texts = docs.select(
        sanitized_text().alias("text"), F.xxhash64("doc_id", "text").alias("seed")
    )
    excerpts = texts.selectExpr(
        "seed",
        f"substring(text, int(pmod(seed, length(text) + 1)), {EXCERPT_CHARS}) AS excerpt",
    )
    examples_per_doc = math.ceil(n_examples / max(n_docs, 1))
    return (
        draw(excerpts, "seed", math.ceil(n_examples / examples_per_doc), n_docs)
        .selectExpr("*", f"explode(sequence(1, {examples_per_doc})) AS use")
        .selectExpr("excerpt", "xxhash64(seed, use) AS seed")
        .mapInArrow(_generate_example_batches, f"text string, spans {SPANS_SCHEMA}")
    )
