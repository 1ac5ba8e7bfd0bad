"""Test the indexed secret scan against plain regex matching. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    make_documents_df,
    prose,
)
from wordkin.llm import queries, secret_scan, trigrams
from wordkin.llm.secret_scan import SecretRule
from wordkin.llm.trigrams import ANY_TEXT, Query, build_trigram_query
from wordkin.sources.tables import create_local_dataframe

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def test_queries_contain_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(True, ("aki", "kia"))
    assert build_trigram_query("ab(c|d)e?") == Query(
        False, (Query(True, ("abc",)), Query(True, ("abd",)))
    )
    assert build_trigram_query(r"(foo)+\d+bar").trigrams() == {"foo", "bar"}
    assert {
        build_trigram_query(p)
        for p in ("[0-9a-f]+", "abc|x", "(abc)*d", "[^a]bc", "aéb")
    } == {ANY_TEXT}


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "é", r"\d", "."]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "{}({})+", "({})*{}"]),
        inner,
        inner,
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_stored_index_prunes_candidates(spark, tmp_path):
    docs_df = make_documents_df(
        spark, ["a TOKEN=abcdefghijkl", "tok oke ken", "toke", prose(0), "ab", None]
    )
    trigrams.build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert rows(trigrams.search(index_df, {"found": build_trigram_query("token")})) == [
        (0, 0b11)
    ]
    assert collect_column_by_id(secret_scan.scan(docs_df, index=index_df), "spans") == [
        [("assign", 2, 20)],
        *5 * [[]],
    ]
    assert collect_column_by_id(
        secret_scan.scan(docs_df, index=index_df.limit(0)), "spans"
    ) == 6 * [[]]


def test_secrets_query_matches_regex_reference(any_spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["ABCDEFG", "deadbeef", "01234567", "token=", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(600)]
    texts += [None, "0123456789abcdef é" * 20_000]
    make_documents_df(any_spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized = ",".join(span for *_, span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *map(serialized.count, REFERENCE_RULES), digest, serialized)
        )
    assert all(sum(row[column] > 0 for row in expected) > 5 for column in (1, 2, 3))
    assert rows(queries.secrets(any_spark, str(tmp_path))) == expected


def test_additional_rules_apply_to_rows_with_null_or_duplicate_ids(spark):
    records = [
        (None, "ghp_" + 36 * "X"),
        (-1, "at ftp://ann:made-up@example.org"),
        (-1, "nothing"),
    ]
    actual_df = secret_scan.scan(
        create_local_dataframe(spark, records, "doc_id long, text string")
    )
    assert rows(actual_df) == [
        (None, [("github", 0, 40)]),
        (-1, []),
        (-1, [("url_password", 6, 21)]),
    ]


def test_scans_edge_case_and_empty_inputs_without_python_udfs(odd_docs, no_docs):
    actual_df = secret_scan.scan(odd_docs)
    assert [row.spans for row in actual_df.collect()] == len(EDGE_CASE_ROWS) * [[]]
    assert not re.search("Python|Arrow", physical_plan(actual_df))
    assert secret_scan.scan(no_docs).collect() == []


def test_rule_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="without any character"):
        SecretRule("any", "x*")
