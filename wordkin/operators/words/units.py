"""Split files into counting units and tokenize the units into words.

A unit is a post or a sentence. Every function here preserves the other columns of its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions import blogs, text
from wordkin.functions.evaluation import evaluate_once
from wordkin.runtime.session import get_shuffle_partitions

POST = "post"
SENTENCE = "sentence"
UNITS = (POST, SENTENCE)

LARGE_FILE_BYTES = 4 << 20


def _replace_column(df: DataFrame, column: str, *new_cols: Column) -> DataFrame:
    return df.select(*(name for name in df.columns if name != column), *new_cols)


def check_unit(unit: str) -> None:
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; choose from {', '.join(UNITS)}")


def files_to_corpus(files: DataFrame) -> DataFrame:
    """Return a delivery's top-level files as ``(file_name, content)``, decoded to text."""
    return (
        files.filter("NOT contains(file_path, '/')")
        .withColumnRenamed("file_path", "file_name")
        .withColumn("content", text.decode_file("content"))
    )


def extract_raw_posts(corpus: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per tagged post, with ``post_idx`` and untrimmed ``text``."""
    bodies = F.posexplode(text.extract_post_bodies("content")).alias("post_idx", "text")
    return _replace_column(corpus, "content", bodies)


def trim_posts(posts: DataFrame) -> DataFrame:
    """Remove spaces and control characters from both ends of ``text``."""
    return posts.withColumn("text", text.trim_blanks("text"))


def extract_posts(corpus: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per tagged post, with ``post_idx`` and trimmed ``text``."""
    return trim_posts(extract_raw_posts(corpus))


def extract_and_repartition_posts(
    corpus: DataFrame, min_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Extract posts like :func:`extract_posts`, repartitioning those from large files evenly.

    Unless ``min_file_bytes`` is 0, the corpus is scanned twice so only large files are shuffled.
    """
    n_partitions = get_shuffle_partitions(corpus.sparkSession)
    if min_file_bytes == 0:
        return trim_posts(extract_raw_posts(corpus).repartition(n_partitions))
    is_large = F.octet_length("content") >= min_file_bytes
    large_file_posts = extract_raw_posts(corpus.filter(is_large)).repartition(
        n_partitions
    )
    return trim_posts(
        extract_raw_posts(corpus.filter(~is_large)).union(large_file_posts)
    )


def extract_dated_posts(corpus: DataFrame) -> DataFrame:
    """Extract each post with its preceding date and the attributes parsed from its file name."""
    post_structs = F.arrays_zip(
        text.extract_post_preambles("content").alias("preamble"),
        text.extract_post_bodies("content").alias("body"),
    )
    return (
        corpus.select("file_name", F.posexplode(post_structs).alias("post_idx", "post"))
        .withColumn("date_tag", blogs.extract_last_date_tag("post.preamble"))
        .select(
            "file_name",
            "post_idx",
            blogs.parse_date("date_tag").alias("post_date"),
            blogs.extract_name_field("file_name", "gender").alias("gender"),
            blogs.extract_age("file_name").alias("age"),
            blogs.extract_name_field("file_name", "topic").alias("topic"),
            blogs.extract_name_field("file_name", "sign").alias("sign"),
            text.trim_blanks("post.body").alias("text"),
        )
    )


def deduplicate_feed_posts(feed: DataFrame) -> DataFrame:
    """Drop posts with a null body and deduplicate by ``post_id``. Also supports streaming input."""
    posts = feed.filter("body IS NOT NULL").dropDuplicates(["post_id"])
    return _replace_column(posts, "body", text.trim_blanks("body").alias("text"))


def split_sentences(posts: DataFrame) -> DataFrame:
    """Split posts into one row per sentence, with ``unit_idx`` and untrimmed ``text``."""
    return _replace_column(
        posts, "text", F.posexplode(text.sentences("text")).alias("unit_idx", "text")
    )


def split_units(posts: DataFrame, unit: str) -> DataFrame:
    """Return the posts unchanged or split into sentences, depending on ``unit``."""
    check_unit(unit)
    return split_sentences(posts) if unit == SENTENCE else posts


def split_both_units(posts: DataFrame) -> DataFrame:
    """Return both posts and sentences in a single scan, with the row type in the ``unit`` column."""
    texts = F.concat(F.array("text"), text.sentences("text"))
    exploded = _replace_column(posts, "text", F.posexplode(texts).alias("unit", "text"))
    return exploded.withColumn("unit", F.expr(f"if(unit = 0, '{POST}', '{SENTENCE}')"))


def tokenize(units: DataFrame) -> DataFrame:
    """Return one row per ``word`` occurrence, with its position ``pos`` in the unit."""
    return _replace_column(
        units, "text", F.posexplode(text.words("text")).alias("pos", "word")
    )


def word_sets(units: DataFrame) -> DataFrame:
    """Return each unit's distinct ``words``.

    Units with no words are kept because they count towards the total.
    """
    return _replace_column(
        units, "text", F.array_distinct(text.words("text")).alias("words")
    )


def folded_word_sets(documents: DataFrame) -> DataFrame:
    """Return the distinct lowercase ``words`` per sentence of free text in any Unicode script."""
    sentence_col = F.explode(F.split("text", text.SENTENCE_END_PATTERN)).alias("text")
    words = evaluate_once(F.array_distinct(text.extract_lowercase_words("text"))).alias(
        "words"
    )
    return _replace_column(
        _replace_column(documents, "text", sentence_col), "text", words
    ).filter("size(words) > 0")
