"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so the join key also includes a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY`."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def join_on_document_key(docs: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    """Join documents with a lookup that has at most one row per :data:`DOCUMENT_KEY`.

    The input columns are nested in a ``document`` struct to avoid column name collisions.
    """
    keyed_df = docs.select(F.struct("*").alias("document"), *document_key())
    return lookup.join(
        keyed_df, DOCUMENT_KEY, how, match_nulls=["doc_id"], spread_by=DOCUMENT_KEY
    )
