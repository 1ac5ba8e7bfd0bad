"""Checkpoints and scratch folders in shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.session import setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_SIZE_ESTIMATE = 1 << 64


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        sc.setCheckpointDir(configured_dir or create_local_root(sc.master))
    return sc.getCheckpointDir()


def create_local_root(master: str) -> str:
    """Create a temporary folder as a fallback for shared storage. Only allowed in local mode."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="wordkin-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return str(
        HadoopPath(spark, get_shared_root(spark)).make_temporary_subfolder(prefix)
    )


def register_checkpoint_cleanup(spark: SparkSession) -> None:
    """Write subsequent checkpoints to a scratch folder, since Spark does not delete them on exit.

    This affects the whole application, so only the code that owns the session should call it.
    """
    spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))


def _drop_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Discard the plan's size estimate if it is unrealistically large.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    With iterative self-joins, the number of digits doubles on every iteration, until query planning
    takes longer than execution.
    """
    spark = df.sparkSession
    query_execution = df._jdf.queryExecution()
    if query_execution.logical().stats().sizeInBytes() < MAX_SIZE_ESTIMATE:
        return df
    rdd_and_schema = query_execution.toRdd(), df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(*rdd_and_schema, False), spark
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage and truncate the lineage.

    Upstream shuffle files are not needed afterwards, so shuffle cleanup is enabled to remove them
    without waiting for garbage collection. A DataFrame reads that setting when it is created.
    """
    spark = rows.sparkSession
    get_shared_root(spark)
    with spark.sparkContext._lock, setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        cleanup_enabled_df = rows.selectExpr("*")
    return _drop_inflated_size_estimate(cleanup_enabled_df.checkpoint())


def checkpoint_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``rows`` partitioned by ``key``, for iterative jobs that aggregate by that key.

    Map-side aggregation then does most of the work before the shuffle. Spark splits skewed
    partitions.
    """
    return checkpoint(rows.hint("rebalance", key))


def checkpoint_with_metrics(
    rows: DataFrame, keep: str = "true", **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate SQL aggregates over them in the same pass.

    Metrics are collected in the job's final stage, where Spark counts each partition exactly once
    regardless of task retries. They cover all input rows, including those that the ``keep``
    predicate filters out of the checkpoint.
    """
    observation = Observation()
    metric_columns = [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    checkpointed_df = checkpoint(
        rows.observe(observation, *metric_columns).filter(keep)
    )
    return checkpointed_df, observation.get
