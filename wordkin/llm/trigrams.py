"""Build a trigram index and translate regular expressions into queries against it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index ignores case and
non-ASCII characters, so a query may return false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once
from wordkin.llm.documents import sanitized_text

# Enumerating more alternatives than this makes a query longer but barely more selective.
MAX_EXACT_STRINGS = 64
MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR over ``parts``, each a trigram or a subquery."""

    needs_all: bool
    parts: tuple[Query | str, ...] = ()

    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )

    def matches(self, postings: Column) -> Column:
        """Return the bitmap of matching documents, given a map from trigram to bitmap."""
        bitmaps = [
            (
                F.coalesce(postings[p], F.lit(0))
                if isinstance(p, str)
                else p.matches(postings)
            )
            for p in self.parts
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


ANY_TEXT = Query(needs_all=True)

# Result of analyzing a subpattern: the exact set of strings it matches, or a query as a fallback.
MatchInfo = set[str] | Query


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(query for query in queries if query != ANY_TEXT)
    return parts[0] if len(parts) == 1 else Query(True, parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if ANY_TEXT in parts:
        return ANY_TEXT
    return parts[0] if len(parts) == 1 else Query(False, parts)


def _as_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = [
        {text[i : i + 3] for i in range(len(text) - 2)} for text in sorted(known)
    ]
    minimal_sets = (
        s for s in trigram_sets if not any(other < s for other in trigram_sets)
    )
    return _any_of(Query(True, tuple(sorted(s))) for s in minimal_sets)


def _analyze_char_class(members: list[tuple[Any, Any]]) -> MatchInfo:
    code_points = set()
    for opcode, value in members:
        if opcode.name not in ("LITERAL", "RANGE"):
            return ANY_TEXT
        code_points.update(
            [value] if opcode.name == "LITERAL" else range(value[0], value[1] + 1)
        )
    if len(code_points) > MAX_CLASS_SIZE or max(code_points) > 127:
        return ANY_TEXT
    return {chr(code_point).lower() for code_point in code_points}


def _analyze_node(opcode: Any, value: Any) -> MatchInfo:
    match opcode.name:
        case "LITERAL":
            return _analyze_char_class([(opcode, value)])
        case "IN":
            return _analyze_char_class(value)
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "BRANCH":
            branches = [_analyze_sequence(branch) for branch in value[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = value
            info = _analyze_sequence(body)
            if min_repeats:
                return _as_query(info)
            return (
                info | {""} if max_repeats == 1 and isinstance(info, set) else ANY_TEXT
            )
    return ANY_TEXT


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> MatchInfo:
    segments: list[MatchInfo] = []
    exact_strings = {""}
    for info in (_analyze_node(*node) for node in nodes):
        if isinstance(info, Query):
            segments += [exact_strings, info]
            exact_strings = {""}
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            segments.append(exact_strings)
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _all_of(map(_as_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies.

    Returns :data:`ANY_TEXT` if the pattern requires no trigram.
    """
    return _as_query(_analyze_sequence(regex_parser.parse(pattern)))


def can_match_empty(pattern: str) -> bool:
    return regex_parser.parse(pattern).getwidth()[0] == 0


def block_and_bit() -> tuple[Column, Column]:
    """Return a document's block number and bit mask in the postings.

    Rows with the same id share a bit, and a null id is treated as 0.
    """
    doc_id = "coalesce(bigint(doc_id), 0L)"
    return F.expr(f"shiftright({doc_id}, 6)"), F.expr(
        f"shiftleft(1L, int({doc_id} & 63))"
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build ``(trigram, block, bitmap)`` postings, where each bitmap covers a block of 64 ids.

    This avoids long posting lists even for frequent trigrams. The index can be persisted and reused
    across scans. Otherwise, Spark pushes the search filter below the shuffle and builds only the
    required postings.
    """
    normalized = F.lower(F.regexp_replace(sanitized_text(), r"[^\x00-\x7F]+", "?"))
    block, bit = block_and_bit()
    # substring is O(1) on binary, whereas on a string it counts characters from the start.
    texts = docs.select(
        block.alias("block"),
        bit.alias("bit"),
        evaluate_once(normalized.cast("binary")).alias("bytes"),
    )
    return (
        texts.filter("length(bytes) >= 3")
        .withColumn("start", F.expr("explode(sequence(1, length(bytes) - 2))"))
        .groupBy(F.expr("string(substring(bytes, start, 3))").alias("trigram"), "block")
        .agg(F.bit_or("bit").alias("bitmap"))
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the blocks containing candidates, with one candidate bitmap column per query name."""
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    return (
        index.filter(F.col("trigram").isin(sorted(query_trigrams)))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select(
            "block",
            *(q.matches(F.col("postings")).alias(n) for n, q in queries.items()),
        )
        .filter(" OR ".join(f"{name} != 0" for name in queries))
    )
