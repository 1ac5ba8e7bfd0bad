"""Test quotation linking on hand-written threads and by round trip. All messages are synthetic."""

from __future__ import annotations

import random
import textwrap

from pyspark.sql import functions as F

from tests.comparing import rows
from tests.llm.corpora import prose, read_rows
from wordkin.llm import queries, quotations
from wordkin.llm.__main__ import main
from wordkin.sources.tables import create_local_dataframe

SCHEMA = "conv_id long, turn long, role string, text string"


def test_email_thread_is_linked_cleaned_and_reordered(spark):
    texts = [
        "Shall we meet at the old harbour on Friday? Bring the maps with you.",
        "Does anybody have a spare tent for two?",
        "Today, Ann wrote:\r\n> SHALL we meet at the old\r\n> harbour on Friday?\r\n\r\nGladly.",
        "> Does anybody have a spare tent for two?\nI do.\n> Nobody said this.\nIt is 2 > 1 m.",
        "> > Shall we meet at the old harbour on Friday?\n> Gladly.\nThen so do I.",
        ">> Bring the maps with you.\nWhich maps?",
        "> A line from some book that is not in the thread.\nWise words.",
    ]
    turns = [(7, turn, "user", text) for turn, text in enumerate(texts)]
    linked_df = quotations.link_replies(create_local_dataframe(spark, turns, SCHEMA))
    assert rows(linked_df.select("position", "depth", "turn", "reply_to", "text")) == [
        (0, 0, 0, None, texts[0]),
        (1, 1, 2, 0, "Gladly."),
        (2, 2, 4, 2, "Then so do I."),
        (3, 1, 5, 0, "Which maps?"),
        (4, 0, 1, None, texts[1]),
        (5, 1, 3, 1, "I do.\nIt is 2 > 1 m."),
        (6, 0, 6, None, "Wise words."),
    ]
    parts_df = quotations.to_chats(linked_df, max_messages=4).selectExpr(
        "part", "messages.turn"
    )
    assert rows(parts_df) == [(0, [0, 2, 4, 5]), (1, [1, 3, 6])]


def test_reconstructs_random_reply_trees_from_quotes(shuffling_spark):
    rng, turns, expected = random.Random(0), [], []
    for conv_id, n_turns in enumerate([1, 5, 120]):
        parents = [rng.choice([None, *range(turn)][-6:]) for turn in range(n_turns)]
        # All conversations share the same texts; replies must not link across conversations.
        texts = [prose(turn, 20) for turn in range(n_turns)]
        for turn, parent in enumerate(parents):
            quoted = [] if parent is None else textwrap.wrap(texts[parent], 30)
            turns.append(
                (
                    conv_id,
                    turn,
                    "user",
                    "".join(f"> {q}\n" for q in quoted) + texts[turn],
                )
            )
        paths = []
        for turn, parent in enumerate(parents):
            paths.append((*(() if parent is None else paths[parent]), turn))
        for position, (*ancestors, turn) in enumerate(sorted(paths)):
            expected.append(
                (
                    conv_id,
                    position,
                    len(ancestors),
                    turn,
                    parents[turn],
                    "user",
                    texts[turn],
                )
            )
    assert (
        rows(
            quotations.link_replies(
                create_local_dataframe(shuffling_spark, turns, SCHEMA)
            )
        )
        == expected
    )


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = prose(1, 50_000)
    turns = [
        (None, 0, None, long_text),
        (None, None, "user", f"> {long_text}"),
        (1, 0, "user", None),
    ]
    turns += [
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (None, 3, "user", ""),
    ]
    extra_columns = {
        name: F.lit("extra")
        for name in ("message", "lines", "parent", "position", "level")
    }
    assert rows(
        quotations.link_replies(
            create_local_dataframe(spark, turns, SCHEMA).withColumns(extra_columns)
        )
    ) == [
        (None, 0, 0, 0, None, None, long_text),
        (None, 1, 1, None, 0, "user", ""),
        (None, 2, 0, 3, None, "user", ""),
        (1, 0, 0, 0, None, "user", ""),
        (1, 1, 0, 1, None, "user", "a"),
        (1, 2, 0, 1, None, "user", "b"),
    ]


def test_empty_input_returns_no_chats(spark):
    assert (
        queries.build_chat_records(create_local_dataframe(spark, [], SCHEMA)).collect()
        == []
    )


def test_cli_writes_all_messages(spark, small_dir, tmp_path):
    main(["quote_free_chats", small_dir, f"{tmp_path}/chats"], spark)
    chats = spark.read.parquet(f"{tmp_path}/chats").collect()
    assert sum(row.n_messages for row in chats) == len(
        read_rows(small_dir, "conversations")
    )
