"""Cluster centers and nearest-center assignment."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordkin.functions.vectors import is_valid_vector
from wordkin.operators.arrays import to_matrix, to_vectors
from wordkin.operators.clustering import kernels
from wordkin.operators.lookup import BROADCAST_SETTING, broadcast_budget


def _max_centers(spark: SparkSession, width: int) -> int:
    return broadcast_budget(spark) // (8 * (width + 1))


def check_model_size(spark: SparkSession, k: int, width: int) -> None:
    """Raise ``ValueError`` if the model is too large to broadcast."""
    if k > _max_centers(spark, width):
        raise ValueError(
            f"{k} centers of {width} coordinates exceed {BROADCAST_SETTING}"
        )


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster ids in ascending order and a matrix with one center per row."""

    ids: np.ndarray
    coordinates: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        return self.coordinates.shape[1]

    @classmethod
    def of(cls, centers: Iterable[tuple[int, Sequence[float]]]) -> Centers:
        """Create centers from ``(cluster_id, vector)`` pairs in any order."""
        ordered = sorted(centers, key=lambda center: center[0])
        ids = np.array([cluster_id for cluster_id, _ in ordered], dtype=np.int64)
        matrix = np.array([vector for _, vector in ordered], dtype=np.float64)
        return cls(ids, matrix if ordered else np.zeros((0, 0)))

    @classmethod
    def numbered(cls, vectors: Iterable[Sequence[float]]) -> Centers:
        """Create centers from vectors, assigning sequential ids starting at 0."""
        return cls.of(enumerate(vectors))

    def moved_to(self, coordinates: np.ndarray) -> Centers:
        return Centers(self.ids, coordinates)

    def broadcast(self, spark: SparkSession) -> Broadcast[np.ndarray]:
        """Check the model size and broadcast the coordinates."""
        check_model_size(spark, *self.coordinates.shape)
        return spark.sparkContext.broadcast(self.coordinates)

    def to_frame(self, spark: SparkSession, **columns: np.ndarray) -> DataFrame:
        """Return ``(cluster_id, center)`` rows with any extra scalar or vector ``columns``."""
        arrays = {"cluster_id": self.ids, "center": self.coordinates, **columns}
        table = {
            name: to_vectors(a) if a.ndim == 2 else a for name, a in arrays.items()
        }
        return spark.createDataFrame(pa.table(table))


def explode_dimensions(centers: DataFrame, vector_col: str = "center") -> DataFrame:
    """Explode a vector column into one row per coordinate, with ``dim`` and ``value`` columns."""
    explode_expr = f"posexplode({vector_col}) AS (dim, value)"
    return centers.selectExpr(
        *(explode_expr if c == vector_col else c for c in centers.columns)
    )


def _collect_valid_rows(df: DataFrame, width: int, *keys: str) -> list[Row]:
    max_rows = _max_centers(df.sparkSession, width)
    rows = (
        df.filter(is_valid_vector("center", width))
        .select(*keys, "center")
        .take(max_rows + 1)
    )
    check_model_size(df.sparkSession, len(rows), width)
    return rows


def collect_centers(df: DataFrame, width: int) -> Centers:
    """Collect the valid centers from a ``(cluster_id, center)`` DataFrame."""
    return Centers.of(_collect_valid_rows(df, width, "cluster_id"))


def collect_center_sets(df: DataFrame, width: int, by: str) -> dict[Any, Centers]:
    """Collect the valid centers, grouped and sorted by the ``by`` column."""
    rows = sorted(_collect_valid_rows(df, width, by, "cluster_id"))
    groups = groupby(rows, key=lambda row: row[by])
    return {
        key: Centers.of(row[1:] for row in group_rows) for key, group_rows in groups
    }


def assign(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the ``cluster_id`` and ``sq_dist`` of each point's nearest center.

    Returns no rows if there are no centers. Only the vectors leave the JVM and there is no shuffle,
    so this also works on streaming DataFrames.
    """
    ids = centers.ids
    centers_bc = centers.broadcast(points.sparkSession)

    @F.arrow_udf("cluster_id bigint, sq_dist double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        indices, distances = kernels.find_nearest_centers(
            to_matrix(vectors), centers_bc.value
        )
        fields = [ids[indices], distances]
        return pa.StructArray.from_arrays(fields, names=["cluster_id", "sq_dist"])

    # Mark the UDF as nondeterministic so a downstream filter on its result does not re-evaluate it.
    nearest_col = find_nearest.asNondeterministic()("vector").alias("_nearest")
    assigned_df = points.filter(F.lit(len(centers) > 0)).select("*", nearest_col)
    return assigned_df.select(*points.columns, "_nearest.*")


def ranked_distances(points: DataFrame, centers: Centers) -> DataFrame:
    """Return ``(point_id, cluster_id, sq_dist, rank)`` per point and center, nearest first."""
    ids = centers.ids
    centers_bc = centers.broadcast(points.sparkSession)

    def rank_centers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in kernels.chunk_slices(len(batch), len(ids))
        )
        for chunk in chunks:
            distances = kernels.squared_distances(
                to_matrix(chunk["vector"]), centers_bc.value
            )
            order = distances.argsort(axis=1, kind="stable")
            lists = map(
                to_vectors, [ids[order], np.take_along_axis(distances, order, axis=1)]
            )
            yield pa.record_batch(
                [chunk["point_id"], *lists], ["point_id", "ids", "distances"]
            )

    return (
        points.filter(F.lit(len(centers) > 0))
        .selectExpr("bigint(point_id) AS point_id", "vector")
        .mapInArrow(
            rank_centers, "point_id bigint, ids array<bigint>, distances array<double>"
        )
        .selectExpr("*", "posexplode(ids) AS (place, cluster_id)")
        .selectExpr(
            "point_id", "cluster_id", "distances[place] AS sq_dist", "place + 1 AS rank"
        )
    )


def with_centers(
    assigned_df: DataFrame, centers: Centers, **columns: np.ndarray
) -> DataFrame:
    """Add ``center`` and any extra per-center columns with a broadcast join on ``cluster_id``."""
    check_model_size(assigned_df.sparkSession, *centers.coordinates.shape)
    centers_df = F.broadcast(centers.to_frame(assigned_df.sparkSession, **columns))
    return assigned_df.join(centers_df, "cluster_id")
