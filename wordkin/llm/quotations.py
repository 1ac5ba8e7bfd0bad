"""Convert threads with quoted replies into chats with the quoted text removed.

Lines starting with ``>`` are quotes, and the number of markers is the nesting level. Quoted
sentences and lines are normalized, hashed and joined to the message where they first appeared. This
identifies each message's parent, even if the quote was truncated, rewrapped or changed in case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once
from wordkin.llm.documents import sanitized_text
from wordkin.llm.reply_order import compute_depth_first_order
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import with_global_row_number
from wordkin.runtime.scratch import checkpoint

QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[ \t>]*+"
# Matches a line that introduces a quote, such as "On Monday, Ann wrote:".
ATTRIBUTION_PATTERN = r"(?dm)^.*\bwr(?:ote|ites):[ \t]*\n(?=\n?[ \t]*>)"
SENTENCE_BREAK_PATTERN = r"[.!?]\s|\n\s*\n"


def parse_lines(text: Column) -> Column:
    """Split text into ``(level, body)`` lines, dropping attributions. Level 0 is unquoted text."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    cleaned = F.regexp_replace(
        F.regexp_replace(text, r"\r\n?", "\n"), ATTRIBUTION_PATTERN, ""
    )
    return F.transform(F.split(cleaned, "\n"), parse_line)


def _extract_unquoted_text(lines: Column) -> Column:
    unquoted = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
    )
    return F.btrim(unquoted, F.lit(" \t\n"))


def _normalize_passage(passage: Column) -> Column:
    return F.lower(F.regexp_replace(passage, r"[^\p{L}\p{N}]+", ""))


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return the hash and ``length`` of each distinct sentence and line, per message and level."""
    level_text = F.expr(
        "array_join(transform(lines, l -> if(l.level = level, l.body, '')), '\n')"
    )
    passages = F.array_union(
        F.split("body", SENTENCE_BREAK_PATTERN), F.split("body", "\n")
    )
    return (
        messages.selectExpr("*", "explode(array_distinct(lines.level)) AS level")
        .select("conv_id", "message", "level", evaluate_once(level_text).alias("body"))
        .select(
            "*",
            evaluate_once(F.length(_normalize_passage(F.col("body")))).alias(
                "level_length"
            ),
        )
        .withColumn(
            "passage",
            F.explode(F.array_distinct(F.transform(passages, _normalize_passage))),
        )
        .filter("passage != ''")
        .selectExpr(
            "message",
            "level",
            "level_length",
            "xxhash64(conv_id IS NULL, conv_id, passage) AS key",
            "length(passage) AS length",
        )
    )


def _find_parents(messages: DataFrame, min_chars: int) -> DataFrame:
    """Return ``(message, parent)``, choosing each parent from the messages it quotes.

    Prefers the lowest quote level, then the most matched characters, then the latest message.
    """
    passages = checkpoint(_extract_passages(messages))
    passage_stats = passages.groupBy("key").agg(
        F.expr("min(message) FILTER (WHERE level = 0) AS parent"),
        F.expr("count_if(level > 0) AS n_quotes"),
    )
    quote_sources = Lookup.of(
        passage_stats.filter("parent IS NOT NULL AND n_quotes > 0"), load="n_quotes"
    )
    return (
        quote_sources.join(passages.filter("level > 0"), "key")
        .filter("parent < message")
        .groupBy("message", "level", "level_length", "parent")
        .agg(F.sum("length").alias("matched"))
        .filter(f"matched >= least({min_chars}, level_length)")
        .groupBy("message")
        .agg(F.expr("max_by(parent, struct(-level, matched, parent)) AS parent"))
    )


def link_replies(turns: DataFrame, min_chars: int = 20) -> DataFrame:
    """Compute the reply order of ``turns(conv_id, turn, role, text)`` and remove quoted text.

    Returns those columns plus ``reply_to`` (the quoted turn) and each message's ``position`` and
    ``depth`` in its conversation's reply trees. A link requires ``min_chars`` matching alphanumeric
    characters, or a full match for shorter quotes. A message without a parent starts a new thread.

    Identical rows are deduplicated. Rows with a null ``conv_id`` form one conversation. Messages
    with a null ``turn`` sort last, and ties are broken by role and text. Null or quote-only text
    produces an empty message. Other columns are dropped.
    """
    deduplicated = turns.select(
        "conv_id", "turn", "role", sanitized_text().alias("text")
    ).distinct()
    numbered = with_global_row_number(
        deduplicated, ["conv_id", F.asc_nulls_last("turn"), "role", "text"], "message"
    )
    messages = numbered.select(
        "*", evaluate_once(parse_lines(F.col("text"))).alias("lines")
    )
    parent_turns = numbered.selectExpr("message AS parent", "turn AS reply_to")
    links = _find_parents(messages, min_chars).join(parent_turns, "parent")
    tree = checkpoint(
        numbered.select("conv_id", "message").join(links, "message", "left")
    )
    positions = compute_depth_first_order(tree.drop("reply_to")).join(
        tree.select("message", "reply_to"), "message"
    )
    cleaned = messages.withColumn("text", _extract_unquoted_text(F.col("lines")))
    columns = "conv_id", "position", "depth", "turn", "reply_to", "role", "text"
    return cleaned.join(positions, "message").select(*columns)


def to_chats(linked_turns: DataFrame, max_messages: int = 64) -> DataFrame:
    """Return ``(conv_id, part, messages)`` chunks of up to ``max_messages``, in reply order."""
    fields = "position", "turn", "reply_to", "role", "text"
    return linked_turns.groupBy(
        "conv_id", F.expr(f"position div {max_messages}").alias("part")
    ).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("messages"))
