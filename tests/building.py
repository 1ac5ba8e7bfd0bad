"""Helpers for building small test inputs and for reading tables without Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import run_sql
from wordkin.sources.sequence_file import CORPUS_SCHEMA
from wordkin.sources.tables import create_local_dataframe

# Two synthetic blogs with four posts and eight sentences.
TWO_BLOGS = {
    "one.xml": (
        "<Blog><date>01,May,2020</date><post>\r\n\t red fox. red hen.\r\n</post>"
        "<post>red fox fox</post></Blog>"
    ),
    "two.xml": "<Blog><post>hen... owl</post><post> </post></Blog>",
}


def make_corpus_df(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    return create_local_dataframe(spark, files.items(), CORPUS_SCHEMA)


def make_texts_df(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), "id int, text string")


def make_word_sets_df(
    spark: SparkSession, word_sets: Iterable[Iterable[str]]
) -> DataFrame:
    return create_local_dataframe(
        spark, ((list(words),) for words in word_sets), "words array<string>"
    )


def make_points_df(
    spark: SparkSession, vectors: Iterable[Sequence[float]]
) -> DataFrame:
    rows = enumerate([float(x) for x in vector] for vector in vectors)
    return create_local_dataframe(spark, rows, "point_id bigint, vector array<double>")


def make_edges_df(
    spark: SparkSession, edges: Iterable[tuple[int, int, int]]
) -> DataFrame:
    symmetric_edges = [
        row for a, b, weight in edges for row in ((a, b, weight), (b, a, weight))
    ]
    return create_local_dataframe(
        spark, symmetric_edges, "src bigint, dst bigint, weight bigint"
    )


def read_matrix(table: str, column: str, order_by: str, data_dir: str) -> np.ndarray:
    """Read an array column of a DuckDB table expression into a matrix."""
    result = run_sql(f"SELECT {column} AS v FROM {table} ORDER BY {order_by}", data_dir)
    return np.array(result["v"].to_pylist())


def pairwise_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def reference_lloyd(
    points: np.ndarray, centers: np.ndarray, iterations: int
) -> np.ndarray:
    centers = centers.astype(float)
    for _ in range(iterations):
        labels = pairwise_squared_distances(points, centers).argmin(axis=1)
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    return centers


def reference_kmeans_cost(points: np.ndarray, centers: np.ndarray) -> float:
    return pairwise_squared_distances(points, centers).min(axis=1).sum()
