"""Convert between Spark array columns and NumPy, and sum fixed-size arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

# Maximum number of partial sums merged by a single task or the driver.
FAN_IN = 16

Summands = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """View an Arrow array of equal-length vectors as a matrix with one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=values[:1] - 1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(values)])]


def split_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Split into slices that each cost less than ``limit``, excluding their last element."""
    return find_runs((costs.cumsum(dtype=np.int64) - costs) // limit)


def sum_arrays(df: DataFrame, array_fn: Summands, size: int) -> np.ndarray:
    """Sum the flat arrays of length ``size`` that ``array_fn`` produces from each partition.

    Each task computes a partial sum. With more than ``FAN_IN`` partitions, the partial sums are
    tree-aggregated on the executors, so the amount collected does not grow with the data.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(array_fn(batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"partial": [total.astype(np.float64).tobytes()]})

    def decode(row: Row) -> np.ndarray:
        return np.frombuffer(row.partial)

    partials = df.mapInArrow(sum_partition, "partial binary")
    n_partials = partials.rdd.getNumPartitions()
    if n_partials <= FAN_IN:
        return sum(map(decode, partials.collect()), np.zeros(size))
    depth = math.ceil(math.log(n_partials, FAN_IN))
    return np.zeros(size) + partials.rdd.map(decode).treeAggregate(
        0.0, np.add, np.add, depth
    )
