"""SparkSession creation, configuration and task sizing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and queries repeat the same stages; reuse generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state holds every post ID, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Cap the task count, because a shuffle creates one block per pair of map and reduce tasks.
MAX_TASKS_PER_SLOT = 32
MAX_TASKS = 100_000


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Both take precedence over ``spark-submit``. The library also works in any other session.
    """
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("wordkin")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for a stage of unknown size."""
    return max(get_task_slots(spark), int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Estimate the number of tasks for a stage whose ``total_work`` is known.

    Spark sizes a stage by its input bytes, which underestimates stages that expand their input.
    The count is capped at a few dozen tasks per slot; beyond that, tasks get larger and may spill.
    """
    n_waves = max(1, math.ceil(total_work / work_per_task / get_task_slots(spark)))
    n_partitions = get_shuffle_partitions(spark)
    return min(
        n_waves * get_task_slots(spark),
        MAX_TASKS_PER_SLOT * n_partitions,
        max(MAX_TASKS, n_partitions),
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_shuffle_partitions(
    spark: SparkSession, limit: int
) -> AbstractContextManager[None]:
    """Temporarily cap the session's number of shuffle partitions at ``limit``."""
    return setting(
        spark,
        SHUFFLE_PARTITIONS_SETTING,
        min(int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), limit),
    )
