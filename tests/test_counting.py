"""Test pair counts and scores against hand-computed values and a brute-force reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.building import TWO_BLOGS, make_corpus_df, make_word_sets_df
from tests.comparing import assert_same_rows, physical_plan, rows, measure_shuffle_write
from wordkin.functions.scores import PAIR_SCORES
from wordkin.operators.words import (
    frequent_sets,
    index,
    pairing,
    reports,
    scoring,
    tally,
    units,
)
from wordkin.operators.words.counts import Counts
from wordkin.operators.words.index import WordIndex
from wordkin.runtime.session import get_task_slots
from wordkin.sources.tables import create_local_dataframe

COUNT_COLUMNS = "n_units bigint, n_a bigint, n_b bigint, n_ab bigint"


def make_skewed_word_sets(seed: int, n_sets: int) -> list[set[str]]:
    """Generate word sets with a few very common words and many rare ones."""
    rng = random.Random(seed)
    return [
        {f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(0, 14))}
        for _ in range(n_sets)
    ]


def make_uniform_word_sets(
    n_sets: int, set_size: int, vocab_size: int
) -> list[set[str]]:
    """Generate fixed-size word sets sampled uniformly from the vocabulary."""
    rng = random.Random(n_sets)
    return [
        {f"w{word}" for word in rng.sample(range(vocab_size), set_size)}
        for _ in range(n_sets)
    ]


def reference_counts(word_sets: list[set[str]], size: int) -> Counter:
    return Counter(
        itemset for words in word_sets for itemset in combinations(sorted(words), size)
    )


@pytest.mark.parametrize(
    ("unit", "expected"),
    [
        (
            "post",
            [
                ("fox", "hen", 4, 2, 2, 1, 3.003992725, 0.0),
                ("fox", "red", 4, 2, 2, 2, 1.666102255, 0.693147181),
                ("hen", "owl", 4, 2, 1, 1, 2.285336875, 0.215761554),
                ("hen", "red", 4, 2, 2, 1, 3.003992725, 0.0),
            ],
        ),
        (
            "sentence",
            [
                ("fox", "red", 8, 2, 3, 2, 2.634255252, 0.323642332),
                ("hen", "red", 8, 2, 3, 1, 3.396421116, 0.010890817),
            ],
        ),
    ],
)
def test_counts_and_scores_match_hand_computed_values(spark, unit, expected):
    posts = units.extract_posts(make_corpus_df(spark, TWO_BLOGS))
    marginals = WordIndex.of(
        units.word_sets(units.split_units(posts, unit))
    ).marginals()
    scores = (
        F.round(score, 9)
        for score in (PAIR_SCORES.similarity(), PAIR_SCORES.mutual_info())
    )
    actual = marginals.select(
        "word_a", "word_b", "n_units", "n_a", "n_b", "n_ab", *scores
    )
    assert rows(actual) == expected


@pytest.mark.parametrize(
    ("counts", "similarity", "mutual_info"),
    [
        ((4, 4, 2, 2), math.nan, 0.0),
        ((1, 1, 1, 1), math.nan, 0.0),
        ((100, 50, 50, 25), 7.138373475, 0.0),
        ((100, 10, 10, 10), 4.563660155, 0.325082973),
        ((2, 1, 1, 0), None, math.log(2)),
    ],
)
def test_score_edge_cases(spark, counts, similarity, mutual_info):
    counts_df = create_local_dataframe(spark, [counts], COUNT_COLUMNS)
    actual = counts_df.select(
        PAIR_SCORES.similarity(), PAIR_SCORES.mutual_info()
    ).first()
    assert tuple(actual) == pytest.approx(
        (similarity, mutual_info), abs=1e-9, nan_ok=True
    )


def test_large_counts_do_not_overflow_or_lose_precision(spark):
    # The products in the first row differ by 4 in 4e24, which is beyond double precision.
    c = 10**12
    counts = [(4 * c, 2 * c - 2, 2 * c + 2, c), (4 * c, 2 * c, 2 * c, c)]
    actual = create_local_dataframe(spark, counts, COUNT_COLUMNS).select(
        PAIR_SCORES.above_chance(),
        PAIR_SCORES.similarity() > 0,
        PAIR_SCORES.mutual_info(),
    )
    assert list(map(tuple, actual.collect())) == [(True, True, 0.0), (False, True, 0.0)]


@pytest.mark.parametrize("min_count", [1, 4])
@pytest.mark.parametrize("session", ["spark", "shuffling_spark", "cramped_spark"])
def test_pair_counts_match_brute_force(request, session, min_count):
    spark = request.getfixturevalue(session)
    long_unit = {f"w{n}" for n in range(2 * pairing.TILE_SIDE + 1)}
    word_sets = [*make_skewed_word_sets(1, 1500), long_unit, *700 * [{"same", "again"}]]
    word_counts = reference_counts(word_sets, 1)
    expected = [
        (a, b, word_counts[a,], word_counts[b,], n, len(word_sets))
        for (a, b), n in reference_counts(word_sets, 2).items()
        if n >= min_count
    ]
    marginals = WordIndex.of(
        make_word_sets_df(spark, word_sets), min_count=min_count
    ).marginals()
    actual = marginals.select("word_a", "word_b", "n_a", "n_b", "n_ab", "n_units")
    assert rows(actual) == sorted(expected)


def test_counts_are_unchanged_after_shuffle_output_loss(spark):
    marginals = WordIndex.of(
        make_word_sets_df(spark, make_skewed_word_sets(2, 500)).repartition(5)
    ).marginals()
    before = rows(marginals)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(marginals) == before


@pytest.mark.parametrize("length", [0, 1, 2, 256, 257, 512, 700])
def test_tiles_cover_every_pair_once(spark, length):
    unit_df = create_local_dataframe(
        spark, [(list(range(length)),)], "items array<int>"
    )
    pairs = pairing.pairs_within(unit_df, "items", "a", "b")
    actual = pairs.selectExpr(
        "count(*)", "count(DISTINCT a, b)", "count_if(a < b)"
    ).first()
    assert set(actual) == {math.comb(length, 2)}


def test_long_unit_pairs_are_balanced_across_partitions(spark):
    unit_df = create_local_dataframe(spark, [(list(range(3000)),)], "items array<int>")
    partition_sizes = (
        pairing.pairs_within(unit_df, "items", "a", "b")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 0.3 * math.comb(
        3000, 2
    )


def test_incremental_counts_match_full_recompute(spark):
    unchanged, removed, added = (make_skewed_word_sets(seed, 60) for seed in (1, 2, 3))
    added += removed[:20]
    delta = Counts.of_change(
        make_word_sets_df(spark, removed), make_word_sets_df(spark, added)
    )
    updated = Counts.sum(
        [Counts.of(make_word_sets_df(spark, unchanged + removed)), delta]
    )
    expected = Counts.of(make_word_sets_df(spark, unchanged + added))
    assert updated.n_units == expected.n_units
    assert_same_rows(updated.words.filter("n_word != 0"), expected.words)
    assert_same_rows(updated.pairs.filter("n_ab != 0"), expected.pairs)


def test_marginals_raise_on_missing_word_count(spark):
    counts = Counts.of(make_word_sets_df(spark, [{"a", "b"}]))
    with pytest.raises(Exception, match="no count for word b"):
        Counts(1, counts.words.filter("word = 'a'"), counts.pairs).marginals().collect()


@pytest.mark.parametrize("k", [1, 3, 5000])
def test_pruning_rare_pairs_preserves_top_k_by_mutual_information(spark, k):
    # The second-ranked pair is below the first pass's minimum count of eight units.
    rng = random.Random(9)
    word_sets = [{f"w{n}" for n in range(8) if rng.random() < 0.3} for _ in range(8000)]
    word_sets += 400 * [{"x", "y"}] + 7 * [{"rare", "twin"}]
    word_sets_df = make_word_sets_df(spark, word_sets)
    above_chance_pairs = (
        WordIndex.of(word_sets_df).marginals().filter(PAIR_SCORES.above_chance())
    )
    sort_keys = F.round("mutual_info", 12).desc(), "word_a", "word_b"
    expected = (
        scoring.mutual_information(above_chance_pairs).orderBy(*sort_keys).limit(k)
    )
    actual = reports.most_informative_pairs(word_sets_df, k).table.drop("rank")
    assert_same_rows(actual, expected)
    assert actual.filter("word_a = 'rare'").count() == (k > 1)


def test_frequent_itemsets_match_brute_force_and_stop_at_max_size(spark):
    # Enumerating every subset of the repeated sentence would produce 16 million itemsets.
    word_sets = make_skewed_word_sets(5, 693) + 7 * [{f"x{n}" for n in range(24)}]
    counts = reference_counts(word_sets, 2) + reference_counts(word_sets, 4)
    expected = [(list(words), n) for words, n in counts.items() if n >= 7]
    actual = frequent_sets.frequent_word_sets(
        make_word_sets_df(spark, word_sets), (2, 4), 0.01, min_count=2
    )
    assert rows(actual) == sorted(expected)


def test_long_unit_itemsets_are_balanced_across_partitions(spark, monkeypatch):
    original_extend = frequent_sets._extend
    partition_sizes = {}

    def extend_spy(occurrences, size):
        extended = original_extend(occurrences, size)
        partition_sizes[size] = [
            n for _, n in extended.groupBy(F.spark_partition_id()).count().collect()
        ]
        return extended

    monkeypatch.setattr(frequent_sets, "_extend", extend_spy)
    unit_df = make_word_sets_df(spark, [{f"x{n}" for n in range(40)}])
    frequent_sets.frequent_word_sets(unit_df, (3, 4), 0.01, min_count=1)
    for size in (3, 4):
        assert (
            sum(partition_sizes[size])
            == math.comb(40, size)
            > 3 * max(partition_sizes[size])
        )


def test_only_posts_from_large_files_are_repartitioned_evenly(spark):
    corpus = make_corpus_df(
        spark, {"hot": 400 * "<post>a b</post>", **TWO_BLOGS}
    ).coalesce(1)
    posts = units.extract_and_repartition_posts(corpus, min_file_bytes=1000)
    assert_same_rows(posts, units.extract_posts(corpus))
    partition_sizes = (
        posts.groupBy("file_name", F.spark_partition_id())
        .count()
        .select("file_name", "count")
    )
    assert rows(partition_sizes) == [
        *4 * [("hot", 100)],
        ("one.xml", 2),
        ("two.xml", 2),
    ]


def test_blogger_support_shuffle_does_not_grow_with_task_count(spark, monkeypatch):
    posts = enumerate(map(list, make_uniform_word_sets(400, 30, 400)))
    word_sets_df = create_local_dataframe(
        spark, posts, "blog_id bigint, words array<string>"
    )
    baseline_shuffle = measure_shuffle_write(reports.blogger_support(word_sets_df, 2))
    monkeypatch.setattr(index, "PAIRS_COUNTED_PER_TASK", 5000)
    assert (
        measure_shuffle_write(reports.blogger_support(word_sets_df, 2))
        < 1.1 * baseline_shuffle
    )


def test_counting_shuffles_less_than_one_byte_per_pair_occurrence(spark):
    sentences = [
        (n % 2, list(words))
        for n, words in enumerate(make_uniform_word_sets(1000, 80, 400))
    ]
    word_sets_df = create_local_dataframe(
        spark, sentences, "lang int, words array<string>"
    )
    counts = WordIndex.of(word_sets_df, by=["lang"]).pair_counts()
    assert measure_shuffle_write(counts, "Bytes") < 1000 * math.comb(80, 2)


def test_counts_aggregate_across_chunks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(tally, "IDS_PER_CHUNK", 50)
    monkeypatch.setattr(tally, "PAIRS_PER_PORTION", 10)
    monkeypatch.setattr(tally, "PAIRS_PER_CHUNK", 50)
    monkeypatch.setattr(tally, "PAIRS_PER_BUCKET", 2000)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    word_sets = make_skewed_word_sets(3, 800)
    actual = WordIndex.of(
        make_word_sets_df(session, word_sets), min_count=3
    ).marginals()
    expected = [
        (a, b, n) for (a, b), n in reference_counts(word_sets, 2).items() if n >= 3
    ]
    assert rows(actual.select("word_a", "word_b", "n_ab")) == sorted(expected)


def test_counting_short_units_shuffles_words_and_counts_once_each(spark):
    plan = physical_plan(
        WordIndex.of(
            make_word_sets_df(spark, make_skewed_word_sets(4, 100))
        ).pair_counts()
    )
    assert plan.count("- Exchange") == 2
    assert "collect_list" not in plan.split("- Exchange")[-1]


def test_pair_counts_are_combined_map_side_across_chunks(spark):
    def measure_shuffle_bytes(n_units: int) -> int:
        counts = WordIndex.of(
            make_word_sets_df(spark, make_uniform_word_sets(n_units, 200, 600))
        ).pair_counts()
        return measure_shuffle_write(counts, "Bytes", by="bucket")

    n_units = get_task_slots(spark) * 3_500_000 // math.comb(200, 2)
    assert measure_shuffle_bytes(2 * n_units) < 1.3 * measure_shuffle_bytes(n_units)


@pytest.mark.parametrize("session", ["spark", "cramped_spark", "shuffling_spark"])
def test_counting_handles_edge_case_units_and_group_keys(request, session):
    long_unit = {f"w{n}" for n in range(pairing.TILE_SIDE + 2)}
    groups = {
        None: [*make_skewed_word_sets(5, 300), long_unit],
        "": 3 * [{"w1", "a"}],
        "xx": [set(), {"a"}],
    }
    input_rows = [
        (lang, list(words)) for lang, word_sets in groups.items() for words in word_sets
    ]
    word_sets_df = create_local_dataframe(
        request.getfixturevalue(session),
        [*input_rows, ("xx", None)],
        "lang string, words array<string>",
    )
    actual = WordIndex.of(word_sets_df, by=["lang"]).marginals()
    assert Counter(
        rows(actual.select("lang", "word_a", "word_b", "n_ab", "n_units"))
    ) == Counter(
        (lang, *pair, n, len(word_sets))
        for lang, word_sets in groups.items()
        for pair, n in reference_counts(word_sets, 2).items()
    )


def test_encoding_shuffles_one_row_per_unit(spark):
    sentences = [
        (n % 2, list(words))
        for n, words in enumerate(make_uniform_word_sets(400, 20, 100))
    ]
    word_sets_df = create_local_dataframe(
        spark, sentences, "lang int, words array<string>"
    )
    assert measure_shuffle_write(
        WordIndex.of(word_sets_df, by=["lang"]).encoded_units()
    ) == len(sentences)


def test_large_vocabulary_shuffles_only_rare_words_as_separate_rows(cramped_spark):
    word_sets = [{*"abcdefghij", f"w{n}"} for n in range(300)]
    word_index = WordIndex.of(make_word_sets_df(cramped_spark, word_sets))
    assert not word_index.vocabulary.is_small
    assert measure_shuffle_write(word_index.encoded_units(), by="unit_id") <= 2 * len(
        word_sets
    )


def test_encoding_preserves_units_and_columns_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    input_rows = [
        (None, list("abcde")),
        (None, list("abcde")),
        (7, list("abcd")),
        (7, []),
        (8, None),
    ]
    word_sets_df = create_local_dataframe(
        session, input_rows, "blog_id bigint, words array<string>"
    )
    encoded = WordIndex.of(word_sets_df, keep=["blog_id"]).encoded_units("blog_id")
    actual = encoded.selectExpr(
        "blog_id", "size(word_ids)", "word_ids = sort_array(word_ids)"
    )
    assert rows(actual) == [(None, 5, True), (None, 5, True), (7, 4, True)]
