"""Expressions for parsing blog files into posts, sentences and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"

# Trim spaces (0x20) and the control characters 0x00-0x1f.
TRIM_CHARS = "".join(map(chr, range(0x21)))

OPENING_TAG = "<post>"
CLOSING_TAG = "</post>"

# Group 1 is the text since the previous post and group 2 the body. Anchoring each match to the end
# of the previous one keeps the search linear in files with many unclosed tags.
_UP_TO_TAG_TEMPLATE = "([^<]*+(?:(?!{tag})<[^<]*+)*+){tag}"
POST_PATTERN = (
    r"\G"
    + _UP_TO_TAG_TEMPLATE.format(tag=OPENING_TAG)
    + _UP_TO_TAG_TEMPLATE.format(tag=CLOSING_TAG)
)

# Tokens are space-delimited; a word is a token's ASCII alphanumeric prefix.
TOKEN_START_PATTERN = r"(?:^| )[\x00-\x1f]*+[^\x00-\x20]"
WORD_PATTERN = r"(?:^| )[\x00-\x1f]*+([a-zA-Z0-9]+)"

UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SENTENCE_END_PATTERN = "[.!?]"
CAPITAL_SIGMA = "\N{GREEK CAPITAL LETTER SIGMA}"


def decode_file(content: Column | str) -> Column:
    """Decode file content as ISO-8859-1, one character per byte."""
    return F.decode(content, ENCODING)


def trim_blanks(text: Column | str) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def extract_post_bodies(content: Column | str) -> Column:
    """Extract the untrimmed text between each pair of post tags, without parsing it as XML."""
    return F.regexp_extract_all(content, F.lit(POST_PATTERN), 2)


def extract_post_preambles(content: Column | str) -> Column:
    """Extract the text between each post's opening tag and the end of the previous post."""
    return F.regexp_extract_all(content, F.lit(POST_PATTERN), 1)


def sentences(text: str) -> Column:
    """Split a trimmed post on periods, dropping trailing empty sentences.

    An empty post yields one empty sentence; a post containing only periods yields none.
    """
    return F.expr(rf"""
        CASE WHEN {text} RLIKE r'\A\.++\z' THEN array()
             ELSE split(trim(TRAILING '.' FROM {text}), r'\.') END
    """)


def words(text: Column | str) -> Column:
    """Tokenize text into words, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 1)


def extract_lowercase_words(text: str) -> Column:
    """Extract Unicode words, lowercasing each one independently.

    Only capital sigma has a context-sensitive lowercase form, so only text containing it needs
    to be tokenized before lowercasing.
    """

    def tokenize(value: Column) -> Column:
        return F.regexp_extract_all(value, F.lit(UNICODE_WORD_PATTERN), 0)

    text_col = F.col(text)
    pretokenized = F.when(
        text_col.contains(CAPITAL_SIGMA), F.array_join(tokenize(text_col), " ")
    )
    return tokenize(F.lower(pretokenized.otherwise(text_col)))
