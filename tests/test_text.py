"""Tests for parsing posts, sentences, words and dates. All test data is synthetic."""

from __future__ import annotations

import string
from datetime import date
from itertools import takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_corpus_df, make_texts_df
from tests.comparing import rows
from tests.odd_tables import make_blog_xml
from wordkin.functions.text import TRIM_CHARS
from wordkin.operators.words import pairing, profile, units


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("don't stop", ["don", "stop"]),
        ("well-known 9-5", ["9", "well"]),
        ('"quoted" (aside) $5', []),
        ("Cat cat cat", ["Cat", "cat"]),
        ("one\ntwo three", ["one", "three"]),
        ("one \n\ttwo", ["one", "two"]),
        ("caf\xe9 \xe9lan", ["caf"]),
        ("a.b c", ["a", "c"]),
        ("snake_case", ["snake"]),
        ("x\xa0y", ["x"]),
    ],
)
def test_words_are_alphanumeric_token_prefixes(spark, text, words):
    assert sorted(units.word_sets(make_texts_df(spark, [text])).first().words) == words


@pytest.mark.parametrize(
    ("post", "sentences"),
    [
        ("a..b..", ["a", "", "b"]),
        (".a", ["", "a"]),
        ("a. .", ["a", " "]),
        ("...", []),
        ("", [""]),
    ],
)
def test_only_trailing_empty_sentences_are_dropped(spark, post, sentences):
    actual_df = units.split_sentences(make_texts_df(spark, [post])).drop("id")
    assert rows(actual_df) == list(enumerate(sentences))


def reference_posts(content: str) -> list[str]:
    posts = []
    while True:
        _, opening_tag, content = content.partition("<post>")
        body, closing_tag, content = content.partition("</post>")
        if not (opening_tag and closing_tag):
            return posts
        posts.append(body.strip(TRIM_CHARS))


def reference_sentences(post: str) -> list[str]:
    sentences = post.split(".")
    while post and sentences and not sentences[-1]:
        sentences.pop()
    return sentences


def reference_words(text: str) -> list[str]:
    is_alnum = (string.ascii_letters + string.digits).__contains__
    prefixes = (
        "".join(takewhile(is_alnum, token.strip(TRIM_CHARS)))
        for token in text.split(" ")
    )
    return [prefix for prefix in prefixes if prefix]


FRAGMENTS = ["<post>", "</post>", "<post", *"ab7  ..\n\t\x00\x7f\xa0\xe9'\U0001f426"]
CONTENTS = st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=40).map(
    lambda parts: "<post>" + "".join(parts)
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(CONTENTS, min_size=20, max_size=40))
def test_tokenization_matches_python_reference_on_random_files(spark, contents):
    files = {str(file_idx): content for file_idx, content in enumerate(contents)}
    expected = [
        (name, post_idx, unit_idx, pos, word)
        for name, content in files.items()
        for post_idx, post in enumerate(reference_posts(content))
        for unit_idx, sentence in enumerate(reference_sentences(post))
        for pos, word in enumerate(reference_words(sentence))
    ]
    sentences_df = units.split_sentences(
        units.extract_posts(make_corpus_df(spark, files))
    )
    assert rows(units.tokenize(sentences_df)) == sorted(expected)


def test_audit_handles_many_unclosed_tags(spark):
    corpus_df = make_corpus_df(
        spark, {"broken": "<post>a</post>" + 300_000 * "<post> b"}
    )
    audit = profile.audit_files(corpus_df).first()
    assert (audit.n_open, audit.n_posts, audit.status) == (300_001, 1, "broken_tags")


def test_only_valid_well_formed_dates_are_parsed(spark):
    expected = {
        "29,February,2020": date(2020, 2, 29),
        "01,January,1900": date(1900, 1, 1),
        **dict.fromkeys(
            ["29,February,2021", "00,May,2021", "3,May,2021", "03,may,2021", ",,"]
        ),
        **dict.fromkeys(["01,May,2100", "03,May,2021\n", " 03,May,2021"]),
    }
    corpus_df = make_corpus_df(
        spark, {raw: make_blog_xml("x", date=raw) for raw in expected}
    )
    actual_df = units.extract_dated_posts(corpus_df).select("file_name", "post_date")
    assert dict(actual_df.collect()) == expected


def test_folded_word_sets_lowercases_each_word_independently(spark):
    # A capital sigma becomes a final sigma at the end of its word, even before an apostrophe.
    docs_df = make_texts_df(spark, ["ΟΣ'Α \xc9t\xe9 \xe9t\xe9! -- ? B2"])
    actual = [row.words for row in units.folded_word_sets(docs_df).collect()]
    assert actual == [["ος", "α", "\xe9t\xe9"], ["b2"]]


def test_nearby_pairs_weight_cooccurrences_by_distance(spark):
    pairs_df = pairing.count_nearby_pairs(
        make_texts_df(spark, ["b a. b c", "c"]), reach=2
    )
    assert rows(pairs_df) == [
        ("a", "b", 2, 1, 2.0),
        ("a", "c", 1, 1, 0.5),
        ("b", "c", 1, 1, 1.0),
    ]


def test_split_units_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="paragraph"):
        units.split_units(make_texts_df(spark, []), "paragraph")
