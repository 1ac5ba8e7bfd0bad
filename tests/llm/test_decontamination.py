"""Tests for templating, slot consistency and coverage. The benchmark questions are synthetic."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.comparing import physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    make_documents_df,
    prose,
    read_rows,
)
from wordkin.llm import decontamination, queries
from wordkin.sources.tables import create_local_dataframe

QUESTION = "{} walks {} to the shop, where {} buys {} pears. How far has {} walked once back at home?"
ITEM = QUESTION.format("Tom", "3 km", "Tom", "five", "Tom")


def make_benchmark_df(spark, *texts):
    return create_local_dataframe(spark, enumerate(texts), "item_id long, text string")


def test_numbers_units_and_names_become_placeholders(spark):
    tokens = decontamination.tokens_of(
        F.lit("Zoë paid $1,200.50 for Two LITERS, often 5km away.")
    )
    [template] = spark.range(1).select(decontamination.to_template(tokens)).first()
    expected = (
        "<name> paid <unit> <number> for <number> <unit> often <number> <unit> away"
    )
    assert template == expected.split()


def test_flags_consistent_substitutions_and_ignores_inconsistent_ones(any_spark):
    cases = {
        ITEM: (True, 0),
        ITEM.upper().replace(" ", " |\n"): (True, 0),
        ITEM.title(): (True, 0),
        QUESTION.format("Maria", "2.5 miles", "Maria", "12", "Maria"): (True, 1),
        QUESTION.format("Maria", "2.5 miles", "Omar", "12", "Lena"): (False, 0),
        "Tom walks 3 km to the shop every day": (False, 0),
    }
    docs = make_documents_df(
        any_spark, (f"{prose(i)} {text} {prose(~i)}" for i, text in enumerate(cases))
    )
    flagged_df = decontamination.flag_contaminated(
        docs, make_benchmark_df(any_spark, ITEM)
    )
    actual = zip(
        collect_column_by_id(flagged_df, "contaminated"),
        collect_column_by_id(flagged_df, "n_reparameterised"),
    )
    assert list(actual) == list(cases.values())


def test_detects_reparameterised_slot_heavy_items(any_spark):
    race_template = (
        "{} drove {} km in {} hours and {} drove {} km in {} hours. Who drove faster?"
    )
    gift_template = "{} gave {} {} kg, {} {} kg and {} {} kg."
    short_template = "What is {}% of {}?"
    list_template = (
        "{} {} {} {} {} {} {}: tell whether these exceed {} {} {} {} {} {} {}"
    )
    items = (
        race_template.format("Tom", 120, 2, "Ann", 90, 3),
        gift_template.format("Tom", "Ann", 1, "Bob", 2, "Eve", 3),
        short_template.format(15, 80),
        list_template.format(*range(14)),
        "name a ripe fruit",
    )
    race_variant = race_template.format("Maria", 200, 4, "Omar", 150, 5)
    gift_variant = gift_template.format("Maria", "Omar", 7, "Lena", 8, "Ivo", 9)
    cases = {
        items[0]: (1, 0),
        items[0].title(): (1, 0),
        race_variant: (1, 1),
        race_variant.removesuffix("Who drove faster?"): (15 / 18, 1),
        race_template.format("Maria", 5, 5, "Maria", 5, 5): (0, 0),
        race_variant.replace("drove", "swam"): (0, 0),
        gift_variant: (1, 1),
        gift_variant.replace("gave", "owed"): (0, 0),
        short_template.format(20, 50): (1, 1),
        list_template.format(*range(50, 64)): (1, 1),
        f"98 {list_template.format(*range(50, 64))} 99": (1, 1),
        "Rent A Small Boat": (0, 0),
    }
    docs = make_documents_df(
        any_spark, (f"{prose(i)} {text} {prose(~i)}" for i, text in enumerate(cases))
    )
    benchmark_df = make_benchmark_df(any_spark, *items)
    flagged_rows = sorted(
        decontamination.flag_contaminated(docs, benchmark_df).collect()
    )
    assert [(row.share, row.n_reparameterised) for row in flagged_rows] == list(
        cases.values()
    )
    clean_ids = [i for i, (coverage, _) in enumerate(cases.values()) if not coverage]
    assert (
        collect_column_by_id(
            decontamination.drop_contaminated(docs, benchmark_df), "doc_id"
        )
        == clean_ids
    )


def test_coverage_of_partial_matches_short_items_and_arithmetic(spark):
    long_item = prose(1, 60)
    short_item = "what colour is ripe rye"
    arithmetic_item = "1 + 2 + 3 + 4 + 5 + 6 + 7 = 28"
    cases = {
        prose(1, 13): 13 / 60,
        prose(1, 12): 0,
        long_item.replace(long_item.split()[30], "edited in"): 59 / 60,
        f"so {short_item}?": 1,
        "what colour is ripe corn": 0,
        arithmetic_item: 1,
        "9 8 7 6 5 4 3 2 1": 0,
        "yes or no": 0,
    }
    benchmark_df = make_benchmark_df(
        spark, long_item, short_item, arithmetic_item, "yes or no", "", None
    )
    flagged_df = decontamination.flag_contaminated(
        make_documents_df(spark, cases), benchmark_df
    )
    assert collect_column_by_id(flagged_df, "share") == list(cases.values())


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(odd_docs):
    benchmark_df = make_benchmark_df(
        odd_docs.sparkSession, prose(6, 20), prose(7, 20), prose(7, 20)
    )
    actual_df = decontamination.drop_contaminated(
        odd_docs, benchmark_df.union(benchmark_df)
    )
    expected_df = odd_docs.filter(
        ~F.coalesce("text", F.lit("")).isin(prose(6), prose(7))
    )
    assert rows(actual_df.select("doc_id", "text")) == rows(
        expected_df.select("doc_id", "text")
    )
    assert decontamination.flag_contaminated(odd_docs, benchmark_df).count() == len(
        EDGE_CASE_ROWS
    )
    assert not re.search(
        "Python|Arrow",
        physical_plan(decontamination.find_leaks(odd_docs, benchmark_df)),
    )


def test_handles_empty_documents_or_benchmark_table(spark, no_docs):
    assert (
        decontamination.flag_contaminated(
            no_docs, make_benchmark_df(spark, ITEM)
        ).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(
            make_documents_df(spark, [ITEM]), make_benchmark_df(spark)
        ).count()
        == 1
    )


def test_query_flags_documents_sharing_long_ngrams_with_benchmark(spark, medium_dir):
    def extract_ngrams(text: str, n: int) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_ids(n: int) -> set:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(row["text"], n)
                for row in read_rows(medium_dir, "benchmark")
            )
        )
        documents = read_rows(medium_dir, "documents")
        return {
            row["doc_id"]
            for row in documents
            if benchmark_ngrams & extract_ngrams(row["text"], n)
        }

    flagged_df = queries.benchmark_leaks(spark, medium_dir).filter("contaminated")
    assert (
        set()
        < find_overlapping_ids(13)
        <= {row.doc_id for row in flagged_df.collect()}
        <= find_overlapping_ids(8)
    )
