"""Tests of the CRF against brute force and of PII detection on held-out text. Data is synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    make_documents_df,
    prose,
)
from wordkin.llm import crf, pii, pii_labels, queries
from wordkin.llm.crf import Lattice, Span
from wordkin.llm.pii_patterns import PII_PATTERNS, find_pattern_spans
from wordkin.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def model(spark) -> crf.Crf:
    return pii.learn(
        pii_labels.generate_synthetic_labels(
            make_documents_df(spark, map(prose, range(50)))
        )
    )


def test_forward_backward_and_viterbi_match_brute_force():
    lengths = [2, 5, 1, 3]
    rng = np.random.default_rng(0)
    lattice = Lattice.of(pa.array(["a b\n\nc d e f g", "", "h\ni j k\n"]))
    scores = rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    marginals, transition_counts = crf.forward_backward(lattice, scores, transitions)
    best_tags = crf.viterbi(lattice, scores.copy(), transitions)
    for slots in np.split(lattice.slots, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(slots))))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(
            scores[paths, slots].sum(axis=1) + transition_scores.sum(axis=1)
        )
        assert best_tags[slots].tolist() == paths[weights.argmax()].tolist()
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, slots] -= probability
            for transition in pairwise(path):
                transition_counts[transition] -= probability
    assert max(abs(marginals).max(), abs(transition_counts).max()) < 1e-9


TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "1",
    "25",
    "256",
    "4111",
    "1111",
    "é",
    "(",
    "x.y",
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "1.2", "a@b.c"]), max_size=30).map(
        "".join
    )
)
def test_prefix_skipping_matches_plain_regex_search(text):
    expected = [
        Span(pii_type, *match.span())
        for pii_type, (prefix, suffix, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(prefix + suffix, text)
        if is_valid(match[0])
    ]
    assert find_pattern_spans(pa.array([text])) == [expected]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 a@b.c_d@e.f", [("email", 2, 7), ("email", 7, 13)]),
        ("1.2.3.0255 256.1.1.1.1", [("ip", 0, 10)]),
        ("4111 1111 1111 1111, 4111 1111 1111 1112", [("card", 0, 19)]),
        ("+1 234 567 and +1 (234) 5678", [("phone", 15, 28)]),
        pytest.param(
            "a" * 10**6 + " x@y.z", [("email", 10**6 + 1, 10**6 + 6)], id="long"
        ),
    ],
)
def test_pattern_matches_must_pass_validation(text, spans):
    assert find_pattern_spans(pa.array([text])) == [spans]


def test_model_redacts_alternate_formats_without_false_positives(spark, model):
    cases = {
        "Call (415) 555-0199, or 415.555.0123 later.": "Call [PHONE], or [PHONE] later.",
        "Ask é ann [at] example [dot] org about it": "Ask é [EMAIL] about it",
        "My card is 4111-1111-1111-1112.\nMail a@example.org": "My card is [CARD].\nMail [EMAIL]",
        "The host 192[.]0[.]2[.]7 answered": "The host [IP] answered",
    }
    non_pii_texts = [
        "On 2021-03-04 at 12:30 we sold 1,250,000 of version 2.11.3 for $19.99 (up 12%)."
    ]
    redacted_df = pii.redact(
        make_documents_df(spark, [*cases, *non_pii_texts, None]), model
    )
    assert collect_column_by_id(redacted_df, "text") == [
        *cases.values(),
        *non_pii_texts,
        None,
    ]


def test_held_out_passages_are_tagged_accurately(spark, model):
    held_out_rows = pii_labels.generate_synthetic_labels(
        make_documents_df(spark, map(prose, range(100, 150))), 1000
    ).collect()
    predictions = model.spans(pa.array([row.text for row in held_out_rows]))
    assert (
        np.mean(
            [
                set(spans) == set(row.spans)
                for spans, row in zip(predictions, held_out_rows)
            ]
        )
        > 0.97
    )


def test_learns_custom_entity_types_from_labelled_data(spark):
    examples = [
        (f"see AB-{1000 + n} on page {n}", [("ticket", 4, 11)]) for n in range(30)
    ]
    examples += [(None, None), ("plain words", [None, ("ticket", None, 3)])]
    ticket_model = pii.learn(
        create_local_dataframe(
            spark, examples, f"text string, spans {pii.SPANS_SCHEMA}"
        )
    )
    assert ticket_model.spans(pa.array(["fixed XYZ-7777 in 2 days"])) == [
        [("ticket", 6, 14)]
    ]


def test_edge_case_rows_pass_through_unchanged(odd_docs, no_docs, model):
    assert [row.spans for row in pii.find_spans(odd_docs, model).collect()] == len(
        EDGE_CASE_ROWS
    ) * [[]]
    assert rows(pii.redact(odd_docs, model).select("text")) == rows(
        odd_docs.select("text")
    )
    assert (
        pii.find_spans(
            no_docs, pii.learn(pii_labels.generate_synthetic_labels(no_docs))
        ).collect()
        == []
    )


def test_query_counts_pattern_matches_and_lists_all_spans(spark, tmp_path):
    text = "at 10.0.0.1 or b@example.org or 415-555-0123 now"
    docs = make_documents_df(spark, [text, None, *map(prose, range(9))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "email:15:28,ip:3:11"
    assert rows(queries.personal_data(spark, str(tmp_path)))[:2] == [
        (
            0,
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},phone:32:44",
        ),
        (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
