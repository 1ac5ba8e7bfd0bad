"""Build, validate and aggregate DataFrames of points."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions import vectors
from wordkin.operators.arrays import sum_arrays, to_matrix

# A coordinate matrix with one row per point, and the corresponding weights.
Block = tuple[np.ndarray, np.ndarray]
BlockFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def with_vector(rows: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Add a ``vector`` of doubles, built from one array column or several numeric columns."""
    source = F.col(columns) if isinstance(columns, str) else F.array(*columns)
    return rows.withColumn("vector", source.cast("array<double>"))


def filter_valid(rows: DataFrame, width: int) -> DataFrame:
    """Return the rows whose ``vector`` is valid for clustering."""
    return rows.filter(vectors.is_valid_vector("vector", width))


def with_status(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn("status", vectors.status("vector", width))


def filter_invalid(rows: DataFrame, width: int) -> DataFrame:
    """Return the rows whose ``vector`` is invalid, with the reason in ``status``."""
    return with_status(rows.filter(~vectors.is_valid_vector("vector", width)), width)


def summarize_by_status(rows: DataFrame, width: int, by: str) -> DataFrame:
    """Return the row count and minimum ``point_id``, grouped by ``by`` and status."""
    return (
        with_status(rows, width)
        .groupBy(by, "status")
        .agg(F.expr("count(*) AS n_points"), F.expr("min(point_id) AS first_point_id"))
    )


def _rows_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        if batch.num_rows:
            yield to_matrix(batch["vector"]), batch["weight"].to_numpy()


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for coordinates, weights in _rows_to_blocks(batches):
        yield pa.record_batch(
            {"matrix": [coordinates.tobytes()], "weights": [weights.tobytes()]}
        )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for matrix_bytes, weight_bytes in zip(batch["matrix"], batch["weights"]):
            weights = np.frombuffer(weight_bytes.as_buffer())
            yield np.frombuffer(matrix_bytes.as_buffer()).reshape(
                len(weights), -1
            ), weights


class PointSet:
    """A points DataFrame wrapper that supports blockwise sums.

    ``weight`` is a SQL expression for the number of points each row represents.
    """

    def __init__(self, rows: DataFrame, weight: str = "1"):
        self.rows = rows
        self._source = rows.selectExpr("vector", f"double({weight}) AS weight")
        self._read_blocks = _rows_to_blocks

    @classmethod
    @contextmanager
    def cached(cls, rows: DataFrame, weight: str = "1") -> Iterator[PointSet]:
        """Yield a point set that is cached as serialized matrices until the context exits.

        Subsequent passes skip row decoding and conversion. Spark recomputes lost blocks from
        ``rows`` and spills to disk what does not fit in memory.
        """
        points = cls(rows, weight)
        points._source = points._source.mapInArrow(
            _serialize_blocks, "matrix binary, weights binary"
        ).persist()
        points._read_blocks = _deserialize_blocks
        try:
            yield points
        finally:
            points._source.unpersist()

    def sum(self, block_fn: BlockFunction, size: int) -> np.ndarray:
        """Sum ``block_fn(coordinates, weights)`` over all blocks. Results have ``size`` values."""
        read_blocks = self._read_blocks

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (block_fn(*block).ravel() for block in read_blocks(batches))

        if size == 0:
            return np.zeros(0)
        return sum_arrays(self._source, map_blocks, size)
