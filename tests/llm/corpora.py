"""Small test corpora. All texts, names, numbers and keys in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    document text_hash size label counts score spans block node key count tokens rank weight target
    copies is_first seed trains draw
""".split()


def prose(seed: int, n_words: int = 60) -> str:
    """Generate random lowercase words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 8) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvw", k=length)) for length in lengths
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def make_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(labels), "doc_id long, label int")


EDGE_CASE_ROWS = (
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "b"),
    (4, "Word", "a"),
    (5, prose(5), "a"),
    (5, prose(5), "a"),
    (5, prose(6), None),
    (None, prose(7), "b"),
    (None, None, None),
    (-8, "😀 É é\x00 İ x " + prose(8), "é"),
    (2**62, prose(9, 60_000), "b"),
)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build null, blank, duplicate and very long documents, with conflicting column names."""
    docs = create_local_dataframe(
        spark, EDGE_CASE_ROWS, "doc_id long, text string, source string"
    )
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return docs.withColumns(extra_cols | {"odd.name": F.create_map(F.lit(1), F.lit(2))})


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
