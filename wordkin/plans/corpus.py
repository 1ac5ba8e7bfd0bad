"""Queries that split the corpus into posts, sentences and words and profile the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordkin.operators.words import counts, pairing, profile, units
from wordkin.operators.words.units import SENTENCE
from wordkin.plans import inputs, sql


def corpus_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed tags and dropped text per file, as a check before a costly scoring run."""
    return profile.audit_files(
        inputs.read_repartitioned_table(spark, data_dir, "blog_corpus")
    )


CORPUS_AUDIT_SQL = rf"""
    WITH per_post AS (
        SELECT file_name, len({sql.WORDS}) AS tokens,
               len([p FOR p IN string_split(text, ' ') IF regexp_matches(p, '[^\x00-\x20]')])
                   AS pieces
        FROM {sql.POSTS}),
    per_file AS (
        SELECT file_name, count(tokens) AS n_posts, count(*) FILTER (tokens = 0) AS n_wordless,
               coalesce(sum(pieces), 0)::BIGINT AS n_pieces,
               coalesce(sum(tokens), 0)::BIGINT AS n_tokens
        FROM blog_corpus LEFT JOIN per_post USING (file_name) GROUP BY file_name)
    SELECT per_file.*, len(string_split(content, '<post>')) - 1 AS n_open,
           len(string_split(content, '</post>')) - 1 AS n_close,
           length(regexp_replace(content, '[\x00-\x7f]', '', 'g')) AS n_non_ascii,
           CASE WHEN n_posts = 0 THEN 'no_posts'
                WHEN n_open = n_posts AND n_close = n_posts THEN 'ok'
                ELSE 'broken_tags' END AS status
    FROM blog_corpus JOIN per_file USING (file_name)
"""


def post_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract trimmed posts from the corpus, indexed from 0 within each file."""
    return units.extract_posts(inputs.corpus(spark, data_dir))


POST_EXTRACT_SQL = f"SELECT * FROM {sql.POSTS}"


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post on periods into sentence-level counting units."""
    return units.split_sentences(post_extract(spark, data_dir))


SENTENCE_SPLIT_SQL = f"SELECT * FROM {sql.SENTENCES}"


def word_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post, preserving word order and duplicates."""
    return units.tokenize(inputs.read_posts(spark, data_dir))


WORD_TOKENIZE_SQL = f"""
    SELECT file_name, post_idx, (generate_subscripts(words, 1) - 1)::INT AS pos,
           unnest(words) AS word
    FROM (SELECT *, {sql.WORDS} AS words FROM {sql.POSTS})
"""


def unit_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's sorted, distinct words. All counts derive from word sets."""
    return inputs.read_word_sets(spark, data_dir, SENTENCE).selectExpr(
        "file_name",
        "post_idx",
        "unit_idx",
        "array_join(sort_array(words), ' ') AS words",
        "size(words) AS n_words",
    )


UNIT_WORD_SET_SQL = f"""
    SELECT file_name, post_idx, unit_idx, len(words)::INT AS n_words,
           coalesce(array_to_string(list_sort(words), ' '), '') AS words
    FROM {sql.SENTENCE_SETS}
"""


def unit_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered word pairs per sentence, for tracing a pair to its source."""
    return pairing.unit_pairs(inputs.read_word_sets(spark, data_dir, SENTENCE))


UNIT_WORD_PAIRS_SQL = (
    f"SELECT * EXCLUDE (text) FROM {sql.pair_occurrences_sql(sql.SENTENCE_SETS)}"
)


def unit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and sentences in a single scan. These totals normalize every score."""
    return profile.count_units(post_extract(spark, data_dir))


UNIT_COUNT_SQL = f"""
    SELECT 'post' AS unit, count(*) AS n_units FROM {sql.POSTS}
    UNION ALL SELECT 'sentence', count(*) FROM {sql.SENTENCES}
"""


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unit, word and word pair counts at post and sentence level."""
    return profile.summarize(inputs.read_posts(spark, data_dir))


CORPUS_SUMMARY_SQL = f"""
    WITH units AS MATERIALIZED (SELECT unit, words, len(words) AS m FROM {sql.UNIT_SETS}),
    singles AS (SELECT DISTINCT unit, unnest(words) FROM units),
    pairs AS (SELECT DISTINCT unit, word_a, word_b FROM {sql.pair_occurrences_sql("units")})
    SELECT unit, count(m) AS n_units, count(*) FILTER (m = 0) AS n_wordless,
           (SELECT count(*) FROM singles WHERE unit = kinds.unit) AS n_words,
           (SELECT count(*) FROM pairs WHERE unit = kinds.unit) AS n_pairs,
           coalesce(sum(m * (m - 1)), 0)::BIGINT AS n_pair_occurrences,
           coalesce(max(m), 0) AS max_words
    FROM (VALUES ('post'), ('sentence')) kinds(unit) LEFT JOIN units USING (unit)
    GROUP BY kinds.unit
"""


def unit_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit length bucket's share of pair occurrences without generating the pairs."""
    return profile.length_histogram(inputs.read_posts(spark, data_dir))


UNIT_LENGTH_PROFILE_SQL = f"""
    SELECT unit, (CASE WHEN m = 0 THEN 0 ELSE 2 ** ceil(log2(m)) END)::BIGINT AS max_words,
           count(*) AS n_units, sum(m * (m - 1))::BIGINT AS n_pair_occurrences,
           n_pair_occurrences / nullif(sum(n_pair_occurrences) OVER (PARTITION BY unit), 0) AS share
    FROM (SELECT unit, len(words) AS m FROM {sql.UNIT_SETS}) GROUP BY unit, max_words
"""


def word_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and sentences with and without each word."""
    word_sets = units.word_sets(
        units.split_both_units(inputs.read_posts(spark, data_dir))
    )
    return counts.word_marginals(word_sets, by=["unit"])


WORD_MARGINALS_SQL = f"""
    SELECT unit, word, count(*) AS n_word, n - count(*) AS n_not_word
    FROM (SELECT unit, n, unnest(words) AS word
          FROM (SELECT *, count(*) OVER (PARTITION BY unit) AS n FROM {sql.UNIT_SETS}))
    GROUP BY unit, word, n
"""


def blogger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units, words and word pairs per blogger file to reveal skew in the corpus."""
    return profile.file_counts(
        inputs.corpus(spark, data_dir), inputs.read_posts(spark, data_dir)
    )


BLOGGER_COUNTS_SQL = f"""
    WITH posts AS MATERIALIZED (SELECT file_name, words FROM {sql.POST_SETS}),
    singles AS (SELECT DISTINCT file_name, unnest(words) FROM posts),
    pairs AS MATERIALIZED {sql.pair_occurrences_sql("posts")},
    things AS (
        SELECT file_name, 'post' AS kind FROM posts
        UNION ALL SELECT file_name, 'sentence' FROM {sql.SENTENCES}
        UNION ALL SELECT file_name, 'word' FROM singles
        UNION ALL SELECT file_name, 'pair' FROM (SELECT DISTINCT * FROM pairs)
        UNION ALL SELECT file_name, 'occurrence' FROM pairs)
    SELECT file_name, count(*) FILTER (kind = 'post') AS n_posts,
           count(*) FILTER (kind = 'sentence') AS n_sentences,
           count(*) FILTER (kind = 'word') AS n_words, count(*) FILTER (kind = 'pair') AS n_pairs,
           count(*) FILTER (kind = 'occurrence') AS n_pair_occurrences
    FROM blog_corpus LEFT JOIN things USING (file_name) GROUP BY file_name
"""
