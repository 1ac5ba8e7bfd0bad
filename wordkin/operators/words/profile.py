"""Exact profiling statistics for a corpus and its files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions import text
from wordkin.functions.evaluation import evaluate_once
from wordkin.operators.words import units
from wordkin.operators.words.index import PAIRS_OF_UNIT, WordIndex


def audit_files(corpus: DataFrame) -> DataFrame:
    """Check each file for unbalanced tags and report its token counts. Requires no shuffle."""
    posts = evaluate_once(text.extract_post_bodies("content")).alias("posts")
    post_text = F.array_join("posts", " ")
    counts = {
        "n_open": F.regexp_count("content", F.lit(text.OPENING_TAG)),
        "n_close": F.regexp_count("content", F.lit(text.CLOSING_TAG)),
        "n_posts": F.size("posts"),
        "n_wordless": F.size(
            F.filter("posts", lambda post: ~post.rlike(text.WORD_PATTERN))
        ),
        "n_pieces": F.regexp_count(post_text, F.lit(text.TOKEN_START_PATTERN)),
        "n_tokens": F.regexp_count(post_text, F.lit(text.WORD_PATTERN)),
        "n_non_ascii": F.regexp_count("content", F.lit(r"[^\x00-\x7f]")),
    }
    status = """
        CASE WHEN n_posts = 0 THEN 'no_posts'
             WHEN n_open != n_posts OR n_close != n_posts THEN 'broken_tags'
             ELSE 'ok' END
    """
    return (
        corpus.select("file_name", "content", posts)
        .select(
            "file_name",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
        .withColumn("status", F.expr(status))
    )


def merge_counts(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each count column by ``key``, filling missing counts with 0."""
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    count_cols = (name for name in combined.columns if name != key)
    return combined.groupBy(key).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols)
    )


def unit_kinds(df: DataFrame) -> DataFrame:
    """Return one row per ``unit`` type, so that a summary lists both even for an empty corpus."""
    return df.sparkSession.sql(f"SELECT explode(array{units.UNITS}) AS unit")


def count_units(posts: DataFrame) -> DataFrame:
    """Count posts and sentences, including those with no words."""
    counts = (
        units.split_both_units(posts).groupBy("unit").agg(F.expr("count(*) AS n_units"))
    )
    return merge_counts("unit", unit_kinds(posts), counts)


def summarize(posts: DataFrame) -> DataFrame:
    """Count units, words and ordered pairs at both post and sentence level."""
    index = WordIndex.of(units.word_sets(units.split_both_units(posts)), by=["unit"])
    unit_stats = index.units.rows.groupBy("unit").agg(
        F.expr("count(*) AS n_units"),
        F.expr("count_if(size(words) = 0) AS n_wordless"),
        F.expr(f"2 * sum({PAIRS_OF_UNIT}) AS n_pair_occurrences"),
        F.expr("max(size(words)) AS max_words"),
    )
    word_counts = index.vocabulary.table.groupBy("unit").agg(
        F.expr("count(*) AS n_words")
    )
    pair_counts = index.sum_over_pairs("2", "n_pairs")
    return merge_counts(
        "unit", unit_kinds(posts), unit_stats, word_counts, pair_counts
    ).select(
        "unit",
        "n_units",
        "n_wordless",
        "n_words",
        "n_pairs",
        "n_pair_occurrences",
        "max_words",
    )


def length_histogram(posts: DataFrame) -> DataFrame:
    """Count units and ordered pair occurrences by unit type and power-of-two size bucket.

    A bucket holds the units with up to ``max_words`` distinct words that fit no smaller bucket.
    """
    max_words = (
        "if(size(words) < 2, size(words), shiftleft(1L, length(bin(size(words) - 1))))"
    )
    share = "try_divide(n_pair_occurrences, sum(n_pair_occurrences) OVER (PARTITION BY unit))"
    return (
        units.word_sets(units.split_both_units(posts))
        .groupBy("unit", F.expr(f"{max_words} AS max_words"))
        .agg(
            F.expr("count(*) AS n_units"),
            F.expr(f"2 * sum({PAIRS_OF_UNIT}) n_pair_occurrences"),
        )
        .withColumn("share", F.expr(share))
    )


def file_counts(files: DataFrame, posts: DataFrame) -> DataFrame:
    """Count each file's posts, sentences, words and ordered pairs that co-occur in a post.

    Distinct pairs are pair occurrences minus duplicates. Only words in two or more of a file's
    posts can produce a duplicate, so all other words are never paired.
    """
    word_sets = units.word_sets(
        posts.withColumn("n_sentences", F.size(text.sentences("text")))
    )
    index = WordIndex.of(word_sets, by=["file_name"], min_count=2, keep=["n_sentences"])
    file_stats = index.units.rows.groupBy("file_name").agg(
        F.expr("count(*) AS n_posts"),
        F.expr("sum(n_sentences) AS n_sentences"),
        F.expr("sum(size(words)) AS n_word_occurrences"),
        F.expr(f"2 * sum({PAIRS_OF_UNIT}) AS n_pair_occurrences"),
    )
    repeated_words = index.vocabulary.table.selectExpr(
        "file_name", "n_word - 1 AS word_repeats"
    )
    repeated_pairs = index.sum_over_pairs("2 * (n_ab - 1)", "pair_repeats")
    return merge_counts(
        "file_name",
        files.select("file_name"),
        file_stats,
        repeated_words,
        repeated_pairs,
    ).selectExpr(
        "file_name",
        "n_posts",
        "n_sentences",
        "n_word_occurrences - word_repeats AS n_words",
        "n_pair_occurrences - pair_repeats AS n_pairs",
        "n_pair_occurrences",
    )
