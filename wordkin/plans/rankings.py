"""Top-k word and pair rankings, and the correlation between the two association scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordkin.functions import blogs
from wordkin.operators.words import reports, scoring, units
from wordkin.operators.words.units import POST, SENTENCE
from wordkin.plans import inputs, sql
from wordkin.plans.inputs import MIN_SUPPORT


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top 10 associated words by post-level mutual information."""
    word_sets = inputs.read_word_sets(spark, data_dir, POST)
    return reports.related_words(word_sets, k=10, min_count=MIN_SUPPORT)


RELATED_WORDS_SQL = f"""
    SELECT word_a AS word, word_b AS partner, n_ab, {sql.MUTUAL_INFO} AS mutual_info,
           row_number() OVER (
               PARTITION BY word_a ORDER BY round(mutual_info, 12) DESC, word_b)::INT AS rank
    FROM {sql.POST_MARGINALS} WHERE c >= 5 AND c * n > a * b QUALIFY rank <= 10
"""


def strongest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's 100 most strongly associated pairs, each with an example sentence."""
    return reports.strongest_pairs(
        units.split_sentences(inputs.read_posts(spark, data_dir)), k=100
    )


STRONGEST_PAIRS_SQL = f"""
    WITH best AS MATERIALIZED (
        SELECT word_a, word_b, n_ab, {sql.MUTUAL_INFO} AS mutual_info,
               row_number() OVER (ORDER BY round(mutual_info, 12) DESC, word_a, word_b)::INT AS rank
        FROM {sql.SENTENCE_MARGINALS} WHERE word_a < word_b AND c * n > a * b QUALIFY rank <= 100)
    SELECT best.*, file_name, text AS example
    FROM best JOIN {sql.pair_occurrences_sql(sql.SENTENCE_SETS)} USING (word_a, word_b)
    QUALIFY row_number() OVER (PARTITION BY rank ORDER BY file_name, post_idx, unit_idx) = 1
"""


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keywords per blog topic, ranked by mutual information with the topic."""
    word_sets = inputs.read_word_sets(spark, data_dir, POST)
    labelled = word_sets.withColumn("topic", blogs.extract_known_topic("file_name"))
    return reports.keywords(labelled, "topic", k=20).withColumnRenamed(
        "n_ab", "n_posts"
    )


TOPIC_KEYWORDS_SQL = f"""
    WITH posts AS (
        SELECT topic, words, count(*) OVER ()::DOUBLE AS n, count(*) OVER (PARTITION BY topic) AS b
        FROM (SELECT {sql.TOPIC} AS topic, words FROM {sql.POST_SETS}) WHERE topic != 'Unknown'),
    cells AS (
        SELECT topic, word, n, b, count(*) AS c, sum(c) OVER (PARTITION BY word)::DOUBLE AS a
        FROM (SELECT *, unnest(words) AS word FROM posts) GROUP BY topic, word, n, b)
    SELECT topic, word, c AS n_posts, {sql.MUTUAL_INFO} AS mutual_info,
           row_number() OVER (
               PARTITION BY topic ORDER BY round(mutual_info, 12) DESC, word)::INT AS rank
    FROM cells WHERE c * n > a * b QUALIFY rank <= 20
"""


def weekly_rising_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pairs per week by week-over-week growth in their share of feed posts."""
    word_sets = units.word_sets(inputs.read_feed_posts(spark, data_dir))
    return reports.rising_pairs(word_sets, "posted_at", k=20, min_count=MIN_SUPPORT)


_WEEK = f"date_trunc('week', {sql.utc_day_sql('posted_at')})::DATE"
WEEKLY_RISING_PAIRS_SQL = f"""
    WITH pairs AS MATERIALIZED (FROM {sql.marginals_sql(sql.word_sets_sql(sql.FEED), _WEEK)}),
    weeks AS (SELECT {_WEEK} + 7 AS grp, count(*) AS m FROM {sql.FEED} GROUP BY ALL)
    SELECT p.grp AS week_start, p.word_a, p.word_b, p.n_ab, coalesce(q.n_ab, 0) AS n_before,
           ((p.n_ab + 1) / p.n) / ((n_before + 1) / m) AS rise,
           row_number() OVER (PARTITION BY p.grp
               ORDER BY (p.n_ab + 1) / (n_before + 1) DESC, p.word_a, p.word_b)::INT AS rank
    FROM pairs p JOIN weeks USING (grp)
    LEFT JOIN pairs q ON q.grp = p.grp - 7 AND q.word_a = p.word_a AND q.word_b = p.word_b
    WHERE p.word_a < p.word_b AND p.n_ab >= 5 QUALIFY rank <= 20
"""


def score_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate similarity with mutual information to assess the impact of switching scores."""
    return scoring.score_agreement(
        inputs.build_word_index(spark, data_dir, SENTENCE).marginals()
    )


SCORE_RANK_AGREEMENT_SQL = f"""
    WITH scores AS (
        SELECT round({sql.SIMILARITY}, 9) AS x, abs(round({sql.MUTUAL_INFO}, 9)) AS y
        FROM {sql.SENTENCE_MARGINALS} WHERE word_a < word_b AND a < n AND b < n),
    ranked AS (
        SELECT x, y, rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) / 2 AS rank_x,
               rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) / 2 AS rank_y
        FROM scores)
    SELECT count(*) AS n_pairs, nullif(corr(x, y), 'NaN') AS pearson,
           nullif(corr(rank_x, rank_y), 'NaN') AS spearman
    FROM ranked
"""
