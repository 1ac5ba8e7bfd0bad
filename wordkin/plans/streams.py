"""Queries that replay a stored table through the streaming jobs in batches, with a restart.

Each query returns the final state of its job's tables after all rows have been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.functions.dates import utc_day
from wordkin.operators.clustering.centers import explode_dimensions
from wordkin.operators.words.units import SENTENCE
from wordkin.plans import inputs, sql
from wordkin.plans.inputs import FEATURE_WIDTH
from wordkin.runtime.scratch import create_scratch_folder
from wordkin.sources.tables import read_table
from wordkin.streaming.points import DriftStream, KMeansStream, LabelStream
from wordkin.streaming.posts import (
    CorpusStream,
    DailyPairStream,
    PairCountStream,
    WordCountStream,
)
from wordkin.streaming.replay import assign_random_deliveries, replay

N_DELIVERIES = 3


def stream_combine_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the combined corpus by appending each incoming file exactly once."""
    job = CorpusStream(spark, output or create_scratch_folder(spark, "stream"))
    replay(
        read_table(spark, data_dir, "blog_files"),
        job,
        assign_random_deliveries(N_DELIVERIES),
    )
    return job.table()


STREAM_COMBINE_FILES_SQL = f"SELECT * FROM {sql.DELIVERY}"


def stream_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count the feed's posts with and without each word."""
    job = WordCountStream(spark, output or create_scratch_folder(spark, "stream"))
    replay(
        read_table(spark, data_dir, "post_feed"),
        job,
        assign_random_deliveries(N_DELIVERIES),
    )
    return job.word_marginals()


STREAM_WORD_COUNTS_SQL = f"""
    SELECT word, count(*) AS n_word, (SELECT count(*) FROM {sql.FEED}) - count(*) AS n_not_word
    FROM (SELECT unnest(words) AS word FROM {sql.word_sets_sql(sql.FEED)}) GROUP BY word
"""


def stream_pair_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the feed's sentence-level similarities from incrementally updated counts."""
    job = PairCountStream(
        spark, output or create_scratch_folder(spark, "stream"), SENTENCE
    )
    replay(
        read_table(spark, data_dir, "post_feed"),
        job,
        assign_random_deliveries(N_DELIVERIES),
    )
    return job.similarities()


STREAM_PAIR_SIMILARITY_SQL = sql.similarities_sql(sql.sentences_sql(sql.FEED))


def stream_daily_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return word pairs found in at least two posts in a day, ignoring posts over 48 hours late."""
    job = DailyPairStream(
        spark, output or create_scratch_folder(spark, "stream"), max_delay_hours=48
    )
    replay(
        read_table(spark, data_dir, "post_feed"),
        job,
        assign_random_deliveries(N_DELIVERIES),
    )
    return job.daily_pairs(min_count=2)


_TIMELY = f"(FROM {sql.FEED} WHERE epoch_us(received_at) - epoch_us(posted_at) <= 48 * 3600e6)"
STREAM_DAILY_PAIRS_SQL = f"""
    SELECT grp AS post_day, word_a, word_b, n_ab, n::BIGINT AS n_posts
    FROM {sql.marginals_sql(sql.word_sets_sql(_TIMELY), sql.utc_day_sql("posted_at"))}
    WHERE word_a < word_b AND c >= 2
"""


def stream_nearest_center(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign incoming points to their nearest center and quarantine invalid points."""
    centers = inputs.start_centers(spark, data_dir)
    job = LabelStream(
        spark, output or create_scratch_folder(spark, "stream"), centers, FEATURE_WIDTH
    )
    replay(
        inputs.read_raw_feature_points(spark, data_dir),
        job,
        assign_random_deliveries(N_DELIVERIES),
    )
    return job.labelled()


_LABELLED = sql.labelled(sql.FEATURE_POINTS, sql.START_CENTERS)
STREAM_NEAREST_CENTER_SQL = f"""
    SELECT point_id, source_id, observed_at, cluster_id, sq_dist FROM {_LABELLED}
"""


def stream_cluster_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each cluster's daily size, spread and drift to show when centers need refitting."""
    centers = inputs.start_centers(spark, data_dir)
    job = DriftStream(
        spark, output or create_scratch_folder(spark, "stream"), centers, FEATURE_WIDTH
    )
    replay(
        inputs.read_raw_feature_points(spark, data_dir),
        job,
        assign_random_deliveries(N_DELIVERIES),
    )
    return job.report()


STREAM_CLUSTER_DRIFT_SQL = f"""
    WITH dated AS MATERIALIZED (
        SELECT *, {sql.utc_day_sql("observed_at")} AS observed_day
        FROM {_LABELLED} WHERE observed_at IS NOT NULL),
    spreads AS (
        SELECT observed_day, cluster_id, center, avg(sq_dist) AS mean_sq_dist
        FROM dated GROUP BY ALL)
    SELECT observed_day, cluster_id, n AS n_points, mean_sq_dist,
           n / sum(n) OVER (PARTITION BY observed_day) AS share,
           list_distance([x / n FOR x IN sums], center) AS drift
    FROM spreads JOIN {sql.cluster_sums_sql("dated", "observed_day, cluster_id")}
        USING (observed_day, cluster_id)
"""


def stream_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the centers from streaming k-means over daily batches, with a decay factor of 0.5."""
    initial_centers = inputs.start_centers(spark, data_dir)
    job = KMeansStream(
        spark,
        output or create_scratch_folder(spark, "stream"),
        initial_centers,
        FEATURE_WIDTH,
        0.5,
    )
    timestamped_df = inputs.read_raw_feature_points(spark, data_dir).filter(
        "observed_at IS NOT NULL"
    )
    replay(timestamped_df, job, delivery=F.unix_date(utc_day("observed_at")))
    return explode_dimensions(job.centers())
