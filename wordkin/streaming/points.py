"""Streaming jobs for cluster assignment, drift monitoring and incremental k-means.

Input streams have the columns ``point_id``, ``source_id``, ``observed_at`` and ``vector``.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wordkin.functions.dates import utc_day
from wordkin.functions.vectors import array_per_dimension, squared_distance
from wordkin.jobs.tables import AdditiveTable, append
from wordkin.operators.clustering import points
from wordkin.operators.clustering.centers import Centers, assign, with_centers
from wordkin.operators.clustering.lloyd import assign_once
from wordkin.operators.clustering.points import PointSet
from wordkin.operators.clustering.variants import update_centers_with_decay
from wordkin.sources.versioned import Snapshot, VersionedStore
from wordkin.streaming.base import AppendingJob, MergingJob, StreamJob

log = logging.getLogger(__name__)


def _add_observed_day(stream_df: DataFrame, width: int) -> DataFrame:
    valid_df = points.filter_valid(stream_df, width).filter("observed_at IS NOT NULL")
    return valid_df.withColumn("observed_day", utc_day("observed_at"))


class LabelStream(AppendingJob):
    """Assigns incoming points to fixed cluster centers and quarantines invalid points.

    Both outputs are partitions of one table, so each batch commits to them atomically.
    """

    schema = (
        "point_id bigint, source_id bigint, observed_at timestamp, cluster_id bigint, "
        "sq_dist double, vector array<double>, status string, section string"
    )
    partition_by = ("section",)

    def __init__(self, spark: SparkSession, folder: str, centers: Centers, width: int):
        super().__init__(spark, folder)
        self.centers = centers
        self.width = width

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        labelled_df = assign(
            points.filter_valid(stream_df, self.width), self.centers
        ).drop("vector")
        combined_df = labelled_df.unionByName(
            points.filter_invalid(stream_df, self.width), allowMissingColumns=True
        )
        return combined_df.withColumn(
            "section", F.expr("if(status IS NULL, 'labelled', 'quarantine')")
        )

    def labelled(self) -> DataFrame:
        return (
            self.table()
            .filter("section = 'labelled'")
            .drop("vector", "status", "section")
        )

    def quarantine(self) -> DataFrame:
        return (
            self.table()
            .filter("section = 'quarantine'")
            .drop("cluster_id", "sq_dist", "section")
        )


class DriftStream(MergingJob):
    """Maintains sums per UTC day and cluster, so late points update the day they were observed."""

    # The table is small, so compact it on every batch.
    DAILY = AdditiveTable(
        "daily_sums", ("observed_day", "cluster_id"), "n_points", max_layers=1
    )

    def __init__(self, spark: SparkSession, folder: str, centers: Centers, width: int):
        super().__init__(spark, folder)
        self.centers = centers
        self.width = width

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return assign(_add_observed_day(stream_df, self.width), self.centers)

    def merge(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        sums_df = batch_df.groupBy(*self.DAILY.keys).agg(
            F.expr("count(*) AS n_points"),
            F.expr("sum(sq_dist) AS cost"),
            *(F.expr(f"sum(vector[{dim}]) AS sum_{dim}") for dim in range(self.width)),
        )
        snapshot.commit(self.DAILY.add(snapshot, sums_df))

    def report(self) -> DataFrame:
        """Return the size, share, mean squared distance and centroid drift per day and cluster."""
        return (
            with_centers(self.DAILY.read(self.store.latest()), self.centers)
            .withColumn("mean", array_per_dimension("sum_{dim} / n_points", self.width))
            .select(
                *self.DAILY.keys,
                "n_points",
                F.expr(
                    "n_points / sum(n_points) OVER (PARTITION BY observed_day) AS share"
                ),
                F.expr("cost / n_points AS mean_sq_dist"),
                F.sqrt(squared_distance("mean", "center")).alias("drift"),
            )
        )


class KMeansStream(StreamJob):
    """Updates the centers once per UTC day of points, discounting earlier days by ``decay`` each time.

    A batch must contain complete days; after downtime it may contain several. The model is committed
    after each day, along with the day and batch ID, so that no day is applied twice.
    Points for a day finalized by an earlier batch are appended to the ``too_late`` table.
    """

    TOO_LATE = "too_late"

    def __init__(
        self, spark: SparkSession, folder: str, start: Centers, width: int, decay: float
    ):
        super().__init__(spark, folder)
        self.store = VersionedStore(spark, f"{folder}/store")
        self.start = start
        self.width = width
        self.decay = decay

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _add_observed_day(stream_df, self.width).withColumn(
            "day", F.unix_date("observed_day")
        )

    def _model(self, snapshot: Snapshot) -> tuple[Centers, np.ndarray]:
        if "centers" not in snapshot.notes:
            return self.start, np.zeros(len(self.start))
        coordinates = np.reshape(
            snapshot.notes["centers"], self.start.coordinates.shape
        )
        return self.start.moved_to(coordinates), np.array(snapshot.notes["weights"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the batch's new days in order, saving the model after each."""
        snapshot = self.store.latest()
        days = sorted(row.day for row in batch_df.select("day").distinct().collect())
        finalized_days = [
            day for day in days if day <= snapshot.notes.get("day", -np.inf)
        ]
        if finalized_days and batch_id > snapshot.notes["batch_id"]:
            log.warning(
                "batch %d has points of %d closed days", batch_id, len(finalized_days)
            )
            late_update = append(
                snapshot,
                self.TOO_LATE,
                batch_df.filter(f"day <= {finalized_days[-1]}").drop("day"),
            )
            snapshot = snapshot.commit(late_update, batch_id=batch_id)

        centers, weights = self._model(snapshot)
        for day in days[len(finalized_days) :]:
            assignment = assign_once(PointSet(batch_df.filter(f"day = {day}")), centers)
            centers, weights = update_centers_with_decay(
                assignment, weights, self.decay
            )
            snapshot = snapshot.commit(
                batch_id=batch_id,
                day=day,
                centers=centers.coordinates.tolist(),
                weights=weights.tolist(),
            )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(stream_df).foreachBatch(self.process)

    def centers(self) -> DataFrame:
        """Return ``(cluster_id, center, weight)`` as of the last processed day."""
        centers, weights = self._model(self.store.latest())
        return centers.to_frame(self.spark, weight=weights)
