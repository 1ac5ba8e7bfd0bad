"""Low-cost approximations of the exact word queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordkin.operators.words import frequent_sets, scoring, sketches, units
from wordkin.operators.words.units import POST
from wordkin.plans import inputs, sql
from wordkin.runtime.scratch import create_scratch_folder
from wordkin.sources.tables import read_table


def approx_corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and pair counts within 5%, to size a scoring run in advance."""
    return sketches.estimate_summary(inputs.read_posts(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that occur in at least 1% of feed posts without counting every pair."""
    word_sets = units.word_sets(inputs.read_feed_posts(spark, data_dir))
    pairs = frequent_sets.frequent_pairs(word_sets, min_share=0.01)
    return pairs.withColumnsRenamed({"n_ab": "approx_count", "n_units": "n_posts"})


APPROX_FREQUENT_PAIRS_SQL = f"""
    SELECT word_a, word_b, n_ab AS approx_count, n::BIGINT AS n_posts
    FROM {sql.marginals_sql(sql.word_sets_sql(sql.FEED))} WHERE word_a < word_b AND 100 * c >= n
"""


def approx_word_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct partners per word to find high-degree words that inflate the pair table."""
    estimates = sketches.estimate_partner_counts(
        inputs.read_word_sets(spark, data_dir, POST)
    )
    return estimates.withColumnRenamed("n_units", "n_posts")


def approx_requested_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fixed-size sketch of the pair counts and estimate the requested counts from it."""
    path = f"{output or create_scratch_folder(spark, 'sketch')}/pair_sketch"
    sketch = sketches.sketch_pair_counts(inputs.read_word_sets(spark, data_dir, POST))
    sketch.write.parquet(path)
    stored_sketch = spark.read.schema(sketch.schema).parquet(path)
    requests = read_table(spark, data_dir, "pair_requests")
    return sketches.estimate_requested_counts(stored_sketch, requests).select(
        "request_id", "approx_count"
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of post-level similarity over all pairs, for choosing a threshold."""
    marginals = inputs.build_word_index(spark, data_dir, POST).marginals()
    return scoring.similarity_percentiles(
        marginals, percents=(1, 10, 25, 50, 75, 90, 99)
    )
