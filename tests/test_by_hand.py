"""Test queries against hand-computed results on small tables. All posts are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from math import log, sqrt

import pytest

from tests.comparing import rows
from tests.odd_tables import MONDAY, make_blog_xml, write_tables
from wordkin.plans import catalog


@pytest.fixture
def query(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as sorted rows."""

    def run_query(
        name: str, columns: str, where: str = "true", **tables: list[tuple]
    ) -> list:
        result_df = catalog.all_queries()[name](spark, write_tables(tmp_path, **tables))
        return [
            pytest.approx(row)
            for row in rows(result_df.filter(where).select(*columns.split()))
        ]

    return run_query


# Ten posts with twelve sentences. Six posts contain "a"; five of those also contain "b".
BLOGS = [
    ("one", make_blog_xml("a b", "a b a", "b a", "a. b", "a. b")),
    ("two", make_blog_xml("a", *"cccc")),
]


def test_association_measures(query):
    columns = (
        "word_a word_b n_ab pmi npmi jaccard confidence_ab confidence_ba chi_square"
    )
    expected = ("a", "b", 5, log(5 / 3), log(5 / 3) / log(2), 5 / 6, 5 / 6, 1, 20 / 3)
    assert query("pair_association_measures", columns, blog_corpus=BLOGS) == [expected]


def test_related_words(query):
    mutual_info = 0.5 * log(5 / 3) + 0.1 * log(1 / 3) + 0.4 * log(2)
    actual = query(
        "related_words", "word partner rank n_ab mutual_info", blog_corpus=BLOGS
    )
    assert actual == [("a", "b", 1, 5, mutual_info), ("b", "a", 1, 5, mutual_info)]


def test_post_versus_sentence_pairs(query):
    by_post = 0.5 * log(5 / 3) + 0.1 * log(550 / 30) + 0.5 * log(950 / 20)
    by_sentence = (
        3 * log(1.2) + 3 * log(828 / 42) + 2 * log(684 / 30) + 9 * log(1692 / 42)
    ) / 12
    columns = "n_posts n_sentences post_similarity sentence_similarity"
    actual = query("post_versus_sentence_pairs", columns, blog_corpus=BLOGS)
    assert actual == [(5, 3, by_post, by_sentence)]


def test_blogger_counts(query):
    columns = "file_name n_posts n_sentences n_words n_pairs n_pair_occurrences"
    actual = query("blogger_counts", columns, blog_corpus=[*BLOGS, ("void", "")])
    assert actual == [
        ("one", 5, 7, 2, 2, 10),
        ("two", 5, 5, 2, 0, 0),
        ("void", 0, 0, 0, 0, 0),
    ]


def test_unit_count(query):
    actual = query("unit_count", "unit n_units", blog_corpus=BLOGS)
    assert actual == [("post", 10), ("sentence", 12)]


def test_unit_length_profile(query):
    columns = "max_words n_units n_pair_occurrences share"
    corpus = [("", make_blog_xml("", "a b", "a b c"))]
    actual = query("unit_length_profile", columns, "unit = 'post'", blog_corpus=corpus)
    assert actual == [(0, 1, 0, 0), (2, 1, 2, 0.25), (4, 1, 6, 0.75)]


def test_monthly_mutual_information(query):
    corpus = [
        ("may", make_blog_xml(*5 * ["a b. c"])),
        ("june", make_blog_xml(*6 * ["a b"], date="30,June,2021")),
    ]
    actual = query(
        "monthly_pair_mutual_info", "month n_ab mutual_info", blog_corpus=corpus
    )
    assert actual == [(date(2021, 5, 1), 5, log(2)), (date(2021, 6, 1), 6, 0)]


def test_topic_prediction_accuracy(query):
    blogs = [
        ("Birds", "owl hen"),
        ("Birds", "owl hen egg"),
        ("Boats", "oar egg"),
        ("Bread", "rye"),
    ]
    corpus = [
        (f"{n}.male.30.{topic}.Leo.xml", make_blog_xml(text))
        for n, (topic, text) in enumerate(blogs)
    ]
    actual = query(
        "topic_prediction_accuracy", "topic predicted_topic n_files", blog_corpus=corpus
    )
    assert actual == [("Birds", "Birds", 2), ("Boats", "Birds", 1), ("Bread", None, 1)]


def make_feed_rows(*posts: tuple[int, int, str]) -> list[tuple]:
    """Build feed rows from ``(blog_id, day, body)`` tuples, with each post delivered twice."""
    dated = (
        (blog_id, MONDAY + timedelta(days=day), body) for blog_id, day, body in posts
    )
    return 2 * [
        (n, blog_id, time, time, body) for n, (blog_id, time, body) in enumerate(dated)
    ]


def test_rising_pairs(query):
    posts = make_feed_rows(
        (1, 0, "a b"), (1, 6, "c"), *5 * [(1, 7, "a b")], *5 * [(1, 13, "c d")]
    )
    actual = query(
        "weekly_rising_pairs", "week_start rank word_a n_before rise", post_feed=posts
    )
    assert actual == [
        (date(2022, 1, 10), 1, "c", 0, 1.2),
        (date(2022, 1, 10), 2, "a", 1, 0.6),
    ]


def test_new_post_coherence(query):
    bodies = "b a b c new", "a c", "new newer", "", None
    posts = make_feed_rows(*((1, 0, body) for body in bodies))
    columns = "post_id n_words n_unknown n_pairs n_seen coherence"
    assert query("new_post_coherence", columns, blog_corpus=BLOGS, post_feed=posts) == [
        (0, 4, 1, 6, 1, log(5 / 3)),
        (1, 2, 0, 1, 0, None),
        (2, 2, 2, 1, 0, None),
        (3, 0, 0, 0, 0, None),
    ]


def test_blogger_support(query):
    posts = make_feed_rows(*((blog_id, 0, "b a b") for blog_id in (9, 9, 4, 4, 1)))
    actual = query(
        "pair_blogger_support", "n_ab n_bloggers top_blog_id top_share", post_feed=posts
    )
    assert actual == [(5, 3, 4, 0.4)]


def pad_vector(n_dims: int, *leading: float) -> list[float]:
    return [*map(float, leading), *(n_dims - len(leading)) * [0.0]]


def make_point_rows(*points: tuple[int, int, float]) -> list[tuple]:
    """Build feature point rows from ``(source_id, day, first coordinate)`` tuples."""
    return [
        (n, source_id, MONDAY + timedelta(days=day), pad_vector(12, x))
        for n, (source_id, day, x) in enumerate(points)
    ]


INITIAL_CENTERS = [(0, pad_vector(12, 0)), (1, pad_vector(12, 10))]


def test_kmeans_per_source(query):
    points = make_point_rows((1, 0, 0), (1, 0, 2), (1, 0, 3), (1, 0, 10), (2, 0, 7))
    columns = "source_id cluster_id value n_points"
    actual = query("kmeans_per_source", columns, "dim = 0", feature_points=points)
    assert actual == [(1, 0, 1, 2), (1, 1, 6.5, 2), (2, 0, 7, 1)]


def test_standardized_kmeans(query):
    # The variance is 17, and every point ends at distance 1 from its center.
    tables = {
        "feature_points": make_point_rows(*((1, 0, x) for x in (0, 2, 8, 10))),
        "start_centers": INITIAL_CENTERS,
    }
    actual = query("kmeans_standardized", "point_id cluster_id sq_dist", **tables)
    assert actual == [(0, 0, 1 / 17), (1, 0, 1 / 17), (2, 1, 1 / 17), (3, 1, 1 / 17)]


def test_cluster_drift(query):
    points = make_point_rows((1, 0, 1), (1, 0, 3), (1, 0, 9), (1, 1, 14))
    columns = "observed_day cluster_id n_points share mean_sq_dist drift"
    assert query(
        "stream_cluster_drift",
        columns,
        feature_points=points,
        start_centers=INITIAL_CENTERS,
    ) == [
        (date(2022, 1, 3), 0, 2, 2 / 3, 5, 2),
        (date(2022, 1, 3), 1, 1, 1 / 3, 1, 1),
        (date(2022, 1, 4), 1, 1, 1, 16, 4),
    ]


def test_cosine_kmeans(query):
    # The last vector clusters with the second axis vector, so the center bisects their angle.
    embeddings = [(n, pad_vector(64, *n * [0], 5), 0) for n in range(10)] + [
        (10, pad_vector(64, 3, 4), 0)
    ]
    actual = query(
        "kmeans_cosine",
        "vec_id cluster_id cosine",
        "cosine < 0.99",
        embeddings=embeddings,
    )
    assert actual == [(1, 1, sqrt(0.9)), (10, 1, sqrt(0.9))]


def test_label_agreement(query):
    labelled_points = [(0, 7), (0, 3), (0, None), (5, None), (9, 1), (9, 2), (9, 2)]
    embeddings = [
        (n, pad_vector(64, x), label) for n, (x, label) in enumerate(labelled_points)
    ]
    columns = "n_points n_labelled top_label purity"
    actual = query("cluster_label_agreement", columns, embeddings=embeddings)
    assert actual == [(1, 0, None, None), (3, 2, 3, 0.5), (3, 3, 2, 2 / 3)]
