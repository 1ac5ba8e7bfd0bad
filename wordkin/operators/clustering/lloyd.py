"""Lloyd's k-means algorithm.

Each iteration is a single pass that does not shuffle the points: every task sums its points by
nearest center, and only those partial sums are transferred. Multiple models can share one pass.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wordkin.operators.clustering import kernels
from wordkin.operators.clustering.centers import Centers
from wordkin.operators.clustering.points import PointSet

log = logging.getLogger(__name__)

# With fewer passes, rereading the table is cheaper than caching it on the executors.
MIN_PASSES_TO_CACHE = 3


@dataclass(frozen=True, eq=False)
class Assignment:
    """Per-cluster aggregates from assigning each point to its nearest center.

    ``n_changed`` counts each cluster's points that were previously assigned to another cluster.
    """

    centers: Centers
    sizes: np.ndarray
    costs: np.ndarray
    n_changed: np.ndarray
    sums: np.ndarray

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their assigned centers."""
        return float(self.costs.sum())

    @property
    def means(self) -> Centers:
        """The centers updated to their cluster means. Empty clusters keep their previous center."""
        sizes = self.sizes[:, None]
        updated = np.divide(
            self.sums, sizes, out=self.centers.coordinates.copy(), where=sizes > 0
        )
        return self.centers.moved_to(updated)

    @property
    def squared_shifts(self) -> np.ndarray:
        """The squared distance from each center to its cluster mean."""
        return np.square(self.means.coordinates - self.centers.coordinates).sum(axis=1)

    @property
    def max_shift(self) -> float:
        """The maximum distance from a center to its cluster mean."""
        return float(np.sqrt(self.squared_shifts.max(initial=0.0)))

    @property
    def gain(self) -> float:
        """The cost reduction from updating the centers to their cluster means."""
        return float(self.sizes @ self.squared_shifts)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one ``(cluster_id, center, mean, coord_sums, n_points, cost)`` row per center."""
        return self.centers.to_frame(
            spark,
            mean=self.means.coordinates,
            coord_sums=self.sums,
            n_points=np.rint(self.sizes).astype(np.int64),
            cost=self.costs,
        )


def assign_all(
    points: PointSet, models: Sequence[Centers], earlier: Centers | None = None
) -> list[Assignment]:
    """Compute the cluster assignment for every model in a single pass.

    Changes are counted against the ``earlier`` centers. If omitted, every point counts as changed.
    """
    shapes = [(len(model), 3 + model.width) for model in models]
    spark = points.rows.sparkSession
    models_bc = [model.broadcast(spark) for model in filter(len, models)]
    prev_bc = earlier.broadcast(spark) if earlier else None

    def aggregate_block(coordinates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        prev_indices = (
            kernels.find_nearest_centers(coordinates, prev_bc.value)[0]
            if prev_bc
            else -1
        )
        parts = []
        for model in (broadcast.value for broadcast in models_bc):
            indices, distances = kernels.find_nearest_centers(coordinates, model)
            stats = (
                np.ones(len(weights)),
                distances,
                indices != prev_indices,
                *coordinates.T,
            )
            sums = [np.bincount(indices, weights * stat, len(model)) for stat in stats]
            parts.append(np.column_stack(sums))
        return np.concatenate(parts)

    end_offsets = np.cumsum([k * n_columns for k, n_columns in shapes], dtype=int)
    totals = points.sum(aggregate_block, end_offsets.max(initial=0))
    tables = (
        part.reshape(shape)
        for part, shape in zip(np.split(totals, end_offsets), shapes)
    )
    assignments = [
        Assignment(model, *table[:, :3].T, table[:, 3:])
        for model, table in zip(models, tables)
    ]
    log.info(
        "k-means pass with costs %s", [assignment.cost for assignment in assignments]
    )
    return assignments


def assign_once(points: PointSet, centers: Centers) -> Assignment:
    """Run :func:`assign_all` for a single model."""
    return assign_all(points, [centers])[0]


def iterate(points: PointSet, models: Sequence[Centers]) -> Iterator[list[Assignment]]:
    """Yield the assignments of successive iterations indefinitely."""
    while True:
        assignments = assign_all(points, models)
        yield assignments
        models = [assignment.means for assignment in assignments]


def check_iterations(iterations: int) -> None:
    if iterations < 1:
        raise ValueError("k-means needs at least one iteration")


def fit_all(
    points: PointSet, initial_models: Sequence[Centers], iterations: int
) -> list[Assignment]:
    """Fit each model and return its last assignment, whose ``means`` are the final centers.

    Stops before ``iterations`` once no center moves, as further iterations give the same result.
    """
    check_iterations(iterations)
    for assignments in islice(iterate(points, initial_models), iterations):
        if all(assignment.max_shift == 0 for assignment in assignments):
            break
    return assignments


def fit(rows: DataFrame, start: Centers, iterations: int) -> Assignment:
    """Run :func:`fit_all` on a points DataFrame with a single set of initial centers."""
    if iterations < MIN_PASSES_TO_CACHE:
        return fit_all(PointSet(rows), [start], iterations)[0]
    with PointSet.cached(rows) as points:
        return fit_all(points, [start], iterations)[0]


def fit_until_converged(
    rows: DataFrame, start: Centers, max_shift: float, max_iterations: int
) -> list[Assignment]:
    """Iterate until no center moves more than ``max_shift``, and return the assignment history.

    Labels are not stored between iterations; they are recomputed from the previous centers.
    """
    history: list[Assignment] = []
    centers, prev_centers = start, None
    with PointSet.cached(rows) as points:
        while len(history) < max_iterations:
            [assignment] = assign_all(points, [centers], prev_centers)
            if not assignment.sizes.any():
                break
            history.append(assignment)
            if assignment.max_shift <= max_shift:
                break
            centers, prev_centers = assignment.means, centers
    return history
