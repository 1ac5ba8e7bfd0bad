"""Test aggregation of daily pair counts across stored layers."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import rows, measure_shuffle_write
from wordkin.jobs import tables
from wordkin.jobs.tables import WORD_COUNTS, DailyPairTable
from wordkin.operators.words import tally
from wordkin.sources.tables import SCHEMAS, create_local_dataframe
from wordkin.sources.versioned import VersionedStore
from wordkin.streaming.posts import DailyPairStream
from wordkin.streaming.replay import replay

NOON = datetime(2020, 5, 4, 12, tzinfo=timezone.utc)
PAIR_COLUMNS = "post_day date, word_a string, word_b string, n_ab bigint"


def run_daily_pair_stream(spark, output_dir, posts) -> DailyPairStream:
    """Replay ``(post_id, batch, posted_at, body)`` rows arriving at noon and return the job."""
    feed = [
        (post_id, batch, posted_at, NOON, body)
        for post_id, batch, posted_at, body in posts
    ]
    job = DailyPairStream(spark, str(output_dir), max_delay_hours=48)
    replay(
        create_local_dataframe(spark, feed, SCHEMAS["post_feed"]), job, F.col("blog_id")
    )
    return job


def test_daily_aggregation_shuffles_less_than_two_bytes_per_stored_row(spark, tmp_path):
    body = " ".join(f"w{n}" for n in range(200))
    job = run_daily_pair_stream(spark, tmp_path, [(n, n, NOON, body) for n in range(2)])
    n_stored = job.store.latest().read(job.PAIRS.name).count()
    assert measure_shuffle_write(job.daily_pairs(min_count=2), "Bytes") < 2 * n_stored


def test_duplicate_empty_undated_and_late_posts_add_no_pairs(spark, tmp_path):
    late_event_time = NOON - timedelta(days=3)
    first_batch = [
        (1, 0, NOON, "b a"),
        (2, 0, NOON, None),
        (3, 0, NOON, ""),
        (4, 0, None, "a b"),
    ]
    second_batch = [
        (1, 1, NOON, "b a"),
        (5, 1, NOON, "a b c a"),
        (6, 1, late_event_time, "a b"),
    ]
    job = run_daily_pair_stream(
        spark, tmp_path, [*first_batch, *second_batch, (7, 2, None, "c")]
    )
    day = NOON.date()
    assert rows(job.daily_pairs()) == [
        (day, "a", "b", 2, 3),
        (day, "a", "c", 1, 3),
        (day, "b", "c", 1, 3),
    ]


@pytest.mark.parametrize(
    ("session", "counted"),
    [
        ("spark", None),
        ("spark", ""),
        ("spark", "abcdefg\u00e9Z"),
        ("shuffling_spark", "abc"),
    ],
)
def test_sums_do_not_depend_on_which_words_are_encoded(
    request, tmp_path, monkeypatch, session, counted
):
    monkeypatch.setattr(tables, "MAX_NUMBERED_WORDS", 6)
    monkeypatch.setattr(tables, "STORED_BYTES_PER_TASK", 2000)
    monkeypatch.setattr(tally, "PAIRS_PER_PORTION", 5)
    spark = request.getfixturevalue(session)
    table = DailyPairTable("pairs")
    expected = Counter()
    snapshot = VersionedStore(spark, str(tmp_path)).latest()
    for n, words in enumerate(["Zabcd\u00e9", "Zcdefg\u00e9"], 1):
        days = (date(1969, 12, 31), date(2020, 5, n), None)
        delta = {(day, *pair): n for day in days for pair in combinations(words, 2)}
        expected.update(delta)
        layer = create_local_dataframe(
            spark, ((*key, n) for key in delta), PAIR_COLUMNS
        )
        snapshot = snapshot.commit(table.add(snapshot, layer))
    if counted is not None:
        words = create_local_dataframe(
            spark, zip(counted, range(1, 99)), "word string, n_word bigint"
        )
        snapshot = snapshot.commit(WORD_COUNTS.add(snapshot, words))
    actual = Counter(rows(table.read(snapshot)))
    assert actual == Counter((*key, n) for key, n in expected.items())
