"""Streaming jobs that incrementally update the corpus and its counts as files and posts arrive.

A post can be redelivered after any delay, so deduplication cannot expire IDs with a watermark. The
IDs are the only streaming state; the much larger counts are stored in tables batch jobs can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.functions.dates import utc_day
from wordkin.jobs.tables import (
    WORD_COUNTS,
    DailyPairTable,
    AdditiveTable,
    append,
    commit_counts,
    read_stored_counts,
    read_stored_total,
)
from wordkin.operators.lookup import Lookup
from wordkin.operators.words import units
from wordkin.operators.words.counts import Counts
from wordkin.operators.words.index import CheckpointedUnits, WordIndex
from wordkin.operators.words.scoring import similarities
from wordkin.runtime.scratch import checkpoint
from wordkin.sources.versioned import Snapshot
from wordkin.streaming.base import AppendingJob, MergingJob


class CorpusStream(AppendingJob):
    """Appends incoming files to a combined corpus."""

    schema = "file_name string, modified_at timestamp, content string"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return units.files_to_corpus(stream_df)


class WordCountStream(MergingJob):
    """Maintains a feed's total post count and the number of posts containing each word."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return units.word_sets(units.deduplicate_feed_posts(stream_df)).select("words")

    def merge(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        posts = CheckpointedUnits.of(batch_df)
        n_units = read_stored_total(snapshot) + posts.n_units
        snapshot.commit(WORD_COUNTS.add(snapshot, posts.word_counts()), n_units=n_units)

    def word_marginals(self) -> DataFrame:
        """Return ``(word, n_word, n_not_word)`` as of the last committed batch."""
        snapshot = self.store.latest()
        n_not_word = F.expr(f"{read_stored_total(snapshot)}L - n_word")
        return WORD_COUNTS.read(snapshot).withColumn("n_not_word", n_not_word)


class PairCountStream(MergingJob):
    """Maintains a feed's total unit count and the number of units containing each word and pair."""

    def __init__(self, spark: SparkSession, folder: str, unit: str):
        super().__init__(spark, folder)
        self.unit = unit

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return units.word_sets(
            units.split_units(units.deduplicate_feed_posts(stream_df), self.unit)
        )

    def merge(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        commit_counts(snapshot, Counts.of_increment(batch_df))

    def similarities(self) -> DataFrame:
        """Compute similarity scores as of the last committed batch, using only the stored counts."""
        return similarities(read_stored_counts(self.store.latest()).marginals())


def _count_daily_pairs(word_sets_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count the units containing each word (``n_word``) and, per ``post_day``, each pair (``n_ab``)."""
    with_epoch_day_df = word_sets_df.withColumn(
        "day", F.expr("bigint(unix_date(post_day))")
    )
    index = WordIndex.of(with_epoch_day_df, keep=["day"])
    pair_counts_df = index.describe(index.pair_counts("day")).selectExpr(
        "date_from_unix_date(day) AS post_day", "word_a", "word_b", "n_ab"
    )
    return index.vocabulary.table.select("word", "n_word"), pair_counts_df


class DailyPairStream(MergingJob):
    """Counts posts and word pairs per UTC posting day, and quarantines late and undated posts.

    Lateness is based on the delay between ``posted_at`` and ``received_at``. Unlike a watermark,
    this produces the same tables regardless of arrival order and batch boundaries.
    """

    DAYS = AdditiveTable("days", ("post_day",), "n_posts")
    PAIRS = DailyPairTable("daily_pairs")
    SET_ASIDE = "set_aside"

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int):
        super().__init__(spark, folder)
        self.max_delay_hours = max_delay_hours

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_sql = "unix_micros(received_at) - unix_micros(posted_at)"
        reason_sql = f"""
            CASE WHEN posted_at IS NULL THEN 'undated'
                 WHEN {delay_sql} > {self.max_delay_hours * 3600 * 10**6} THEN 'late' END
        """
        return units.deduplicate_feed_posts(stream_df).withColumn(
            "reason", F.expr(reason_sql)
        )

    def merge(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        posts_df = checkpoint(batch_df)
        on_time_df = posts_df.filter("reason IS NULL").withColumn(
            "post_day", utc_day("posted_at")
        )
        word_counts_df, pair_counts_df = _count_daily_pairs(units.word_sets(on_time_df))
        snapshot.commit(
            self.DAYS.add(
                snapshot,
                on_time_df.groupBy("post_day").agg(F.expr("count(*) AS n_posts")),
            ),
            self.PAIRS.add(snapshot, pair_counts_df),
            WORD_COUNTS.add(snapshot, word_counts_df),
            append(snapshot, self.SET_ASIDE, posts_df.filter("reason IS NOT NULL")),
        )

    def daily_pairs(self, min_count: int = 1) -> DataFrame:
        """Return ``(post_day, word_a, word_b, n_ab, n_posts)`` as of the last committed batch."""
        snapshot = self.store.latest()
        pair_counts_df = self.PAIRS.read(snapshot).filter(f"n_ab >= {min_count}")
        return Lookup.of(self.DAYS.read(snapshot), load="n_posts").join(
            pair_counts_df, "post_day"
        )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated posts excluded from the counts, each with its ``reason``."""
        return self.store.latest().read(self.SET_ASIDE)
