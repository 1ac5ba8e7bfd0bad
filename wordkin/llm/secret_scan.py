"""Scan for credentials by finding candidates in a trigram index and verifying them with regexes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once
from wordkin.llm import trigrams
from wordkin.llm.documents import let, sanitized_text
from wordkin.operators.lookup import Lookup


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports leftmost, non-overlapping matches of ``pattern``.

    A match counts only if capture group ``group`` has at least ``min_length`` characters. The
    pattern must have the same semantics in Java, which runs it, and Python, which analyses it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if trigrams.can_match_empty(self.pattern):
            raise ValueError(
                f"the pattern of {self.kind!r} can match without any character"
            )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[\w.%-]{1,64}:[^\s/@]{4,128}@"),
)


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array in O(log n) passes."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    exponents = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))
    return F.aggregate(exponents, values, add_shifted)


def _verified_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the rule's spans in a text that has at least one match.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def build_spans(parts: Column) -> Column:
        match_lengths = parts["matches"]

        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                (end - match_lengths[i]).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
            )
            return F.when(parts["values"][i] >= rule.min_length, span)

        offset_deltas = F.transform(
            match_lengths, lambda length, i: parts["gaps"][i] + length
        )
        return F.array_compact(
            F.transform(let(offset_deltas, _prefix_sums), build_span)
        )

    parts = F.struct(
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)).alias("matches"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)).alias(
            "values"
        ),
        lengths(F.split(text, rule.pattern)).alias("gaps"),
    )
    return let(parts, build_spans)


def scan(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(kind, start, end)``, for each input row.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    by rule order, and spans from different rules may overlap. Null and empty texts have no spans.

    A rule runs only on documents containing its required trigrams, or on all if it requires none.
    ``index`` may be a stored :func:`~wordkin.llm.trigrams.build_index` of the same documents.
    """
    if not rules:
        raise ValueError("there is no rule to scan for")
    block, bit = trigrams.block_and_bit()
    df = docs.select(
        "doc_id", sanitized_text().alias("text"), block.alias("block"), bit.alias("bit")
    )
    queries = {
        f"rule_{rank}": trigrams.build_trigram_query(rule.pattern)
        for rank, rule in enumerate(rules)
    }
    indexed = {
        name: query for name, query in queries.items() if query != trigrams.ANY_TEXT
    }
    if indexed:
        postings = trigrams.build_index(docs) if index is None else index
        df = Lookup.of(trigrams.search(postings, indexed)).join(df, "block", "left")

    text, spans_per_rule = F.col("text"), []
    for rank, (name, rule) in enumerate(zip(queries, rules)):
        is_candidate = F.expr(
            f"coalesce({name} & bit, 0) != 0" if name in indexed else "true"
        )
        has_match = is_candidate & text.rlike(rule.pattern)
        spans_per_rule.append(F.when(has_match, _verified_spans(text, rule, rank)))

    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*spans_per_rule)))),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            *(span[key].alias(key) for key in ("start", "end")),
        ),
    )
    return df.select("doc_id", evaluate_once(spans).alias("spans"))
