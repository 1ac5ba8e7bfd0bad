"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.session import limit_shuffle_partitions, estimate_task_count
from wordkin.streaming.base import StreamJob

BYTES_PER_PARTITION = 16 << 20


def assign_random_deliveries(n_deliveries: int) -> Column:
    """Assign rows to random deliveries to simulate out-of-order data and cross-batch duplicates."""
    return F.floor(F.rand(seed=0) * n_deliveries)


def _stage_deliveries(
    rows: DataFrame, delivery: Column, staging_dir: HadoopPath
) -> list[HadoopPath]:
    """Write ``rows`` partitioned by delivery and return the partition directories in order."""
    rows.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        str(staging_dir)
    )
    delivery_ids = sorted(
        int(name.split("=")[1]) for name in staging_dir.names() if "=" in name
    )
    if not delivery_ids:
        # Stage one empty batch so that the job still creates its tables.
        rows.write.parquet(str(staging_dir / "empty"))
        return [staging_dir / "empty"]
    return [staging_dir / f"delivery={delivery_id}" for delivery_id in delivery_ids]


def replay(rows: DataFrame, job: StreamJob, delivery: Column) -> None:
    """Stream ``rows`` into a new ``job``, one batch per value of the integer column ``delivery``.

    Directory moves are not atomic on some storage systems, so the query runs only once a delivery is
    fully in the job's ``inbox``. It resumes from its checkpoint, reads all available files and stops.
    """
    spark = rows.sparkSession
    job_dir = HadoopPath(spark, job.folder)
    delivery_dirs = _stage_deliveries(rows, delivery, job_dir / "staging")
    n_partitions = estimate_task_count(
        spark, (job_dir / "staging").size(), BYTES_PER_PARTITION
    )
    inbox_dir = job_dir / "inbox"
    inbox_dir.make_folder()
    stream_df = spark.readStream.schema(rows.schema).parquet(
        str(inbox_dir), recursiveFileLookup=True
    )

    for index, delivery_dir in enumerate(delivery_dirs):
        delivery_dir.move_to(inbox_dir / f"delivery-{index}")
        # Spark never coalesces state store partitions, so set their count when the query starts.
        with limit_shuffle_partitions(spark, n_partitions):
            query = job.writer(stream_df).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
