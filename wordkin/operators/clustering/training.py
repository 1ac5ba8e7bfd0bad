"""K-means training with automatic initialization, and model selection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordkin.operators.clustering import lloyd, seeding
from wordkin.operators.clustering.centers import Centers
from wordkin.operators.clustering.lloyd import Assignment
from wordkin.operators.clustering.points import PointSet
from wordkin.sources.tables import create_local_dataframe

# A fit has converged once another iteration would reduce its cost by at most this fraction.
SETTLED_GAIN = 0.002
MAX_SETTLING_PASSES = 200

# Relative tolerance within which trial costs are considered tied.
TIED_COSTS = 1e-9


def fit_from_sample(
    rows: DataFrame, k: int, iterations: int, seed: int = seeding.DEFAULT_SEED
) -> tuple[list[Row], Centers]:
    """Return ``k`` random seed points and the centers after exactly ``iterations`` updates."""
    seeds = seeding.sample_points(rows, k, seed)
    return seeds, lloyd.fit(rows, seeding.as_centers(seeds), iterations).means


def _reseed_empty_clusters(
    points: PointSet, assignment: Assignment, k: int, seed: int
) -> Centers:
    """Drop empty clusters and sample distant points, if any, to restore up to ``k`` centers."""
    non_empty = Centers.numbered(assignment.centers.coordinates[assignment.sizes > 0])
    new_seeds = seeding.sample_by_squared_distance(
        points.rows, non_empty, k - len(non_empty), seed
    )
    return Centers.numbered(
        [*non_empty.coordinates, *(row.vector for row in new_seeds)]
    )


def _propose_next_centers(
    points: PointSet, assignment: Assignment, k: int, seed: int
) -> Centers | None:
    """Return the centers for the next iteration, or None if the fit has converged."""
    has_zero_cost = assignment.cost == 0
    if not assignment.sizes.all() or (
        len(assignment.centers) < k and not has_zero_cost
    ):
        return _reseed_empty_clusters(points, assignment, k, seed)
    if has_zero_cost or not assignment.gain > SETTLED_GAIN * assignment.cost:
        return None
    return assignment.means


def settle(
    points: PointSet, starts: Mapping[int, Centers], seed: int = seeding.DEFAULT_SEED
) -> dict[int, Assignment]:
    """For each k, iterate from its initial centers until convergence with k non-empty clusters.

    All models share each pass over the data. A model ends with fewer than k centers only if the
    data has fewer than k distinct vectors.
    """
    results: dict[int, Assignment] = {}
    pending = dict(starts)
    for _ in range(MAX_SETTLING_PASSES):
        assignments = dict(
            zip(pending, lloyd.assign_all(points, list(pending.values())))
        )
        results.update(assignments)
        proposals = {
            k: _propose_next_centers(points, fit, k, seed)
            for k, fit in assignments.items()
        }
        pending = {
            k: centers for k, centers in proposals.items() if centers is not None
        }
        if not pending:
            return results
    raise RuntimeError(f"k-means did not settle within {MAX_SETTLING_PASSES} passes")


def fit_each_k(
    rows: DataFrame, ks: Sequence[int], seed: int = seeding.DEFAULT_SEED
) -> dict[int, Assignment]:
    """Fit a model to convergence for each feasible k. Costs are non-increasing in k."""
    fits: dict[int, Assignment] = {}
    with PointSet.cached(rows) as points:
        seeds = seeding.init_kmeans_parallel(points, max(ks), seed)
        initial_centers = {
            k: seeding.as_centers(seeds[:k]) for k in sorted(ks) if k <= len(seeds)
        }
        previous_fit = None
        for k, fit in settle(points, initial_centers, seed).items():
            if previous_fit is not None and fit.cost > previous_fit.cost:
                # Poor local optimum. Warm-start from the previous fit, since adding centers
                # cannot increase its cost.
                fit = settle(points, {k: previous_fit.centers}, seed)[k]
            fits[k] = previous_fit = fit
    return fits


def _best_trials(results: Mapping[int, Assignment]) -> list[int]:
    """Return the id of the lowest-cost trial for each k, breaking ties by lowest id."""
    costs_by_k: dict[int, dict[int, float]] = defaultdict(dict)
    for trial_id, result in results.items():
        costs_by_k[len(result.centers)][trial_id] = result.cost
    best_ids = []
    for costs in costs_by_k.values():
        threshold = min(costs.values()) * (1 + TIED_COSTS)
        best_ids.append(
            min(trial_id for trial_id, cost in costs.items() if cost <= threshold)
        )
    return best_ids


def run_trials(
    rows: DataFrame, starts: Mapping[int, Centers], iterations: int
) -> DataFrame:
    """Fit one model per initialization in shared passes and flag the best per k with ``is_best``.

    The other columns are those of :func:`models_table`, keyed by ``trial_id``.
    """
    with PointSet.cached(rows) as points:
        fits = lloyd.fit_all(points, list(starts.values()), iterations)
        results = dict(
            zip(starts, lloyd.assign_all(points, [fit.means for fit in fits]))
        )
    is_best = F.col("trial_id").isin(_best_trials(results))
    return models_table(rows.sparkSession, results, "trial_id").withColumn(
        "is_best", is_best
    )


def models_table(
    spark: SparkSession, models: Mapping[int, Assignment], key: str
) -> DataFrame:
    """Return one row per model and center: ``(key, cluster_id, center, n_points, total_cost)``."""
    rows = [
        (model_id, int(cluster_id), center.tolist(), int(size), fit.cost)
        for model_id, fit in models.items()
        for cluster_id, center, size in zip(
            fit.centers.ids, fit.centers.coordinates, fit.sizes
        )
    ]
    center_schema = (
        "cluster_id bigint, center array<double>, n_points bigint, total_cost double"
    )
    return create_local_dataframe(spark, rows, f"{key} bigint, {center_schema}")
