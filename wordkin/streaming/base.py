"""Base classes for streaming jobs with exactly-once append and merge sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wordkin.runtime.paths import HadoopPath
from wordkin.sources.versioned import Snapshot, VersionedStore


class StreamJob(ABC):
    """A streaming query with a dedicated directory for its checkpoint and output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the sink."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that, once started, resumes from the job's checkpoint."""
        return self.prepare(stream_df).writeStream.option(
            "checkpointLocation", self.checkpoint
        )

    def exists(self) -> bool:
        """Return whether the job has a checkpoint, meaning it has been started before."""
        return HadoopPath(self.spark, self.checkpoint).exists()


class AppendingJob(StreamJob):
    """Appends rows to a Parquet table through Spark's file sink, whose log makes batches atomic."""

    schema: str
    partition_by: tuple[str, ...] = ()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            super()
            .writer(stream_df)
            .format("parquet")
            .option("path", f"{self.folder}/table")
        )
        return writer.partitionBy(*self.partition_by)

    def table(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")


class MergingJob(StreamJob):
    """Merges each micro-batch into the tables of a versioned store.

    The batch ID is committed atomically with the tables, which makes retries idempotent: a batch
    replayed after a restart either was committed and is skipped, or has not changed the store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = VersionedStore(spark, f"{folder}/store")

    @abstractmethod
    def merge(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        """Merge ``batch_df`` into ``snapshot``, committing exactly one new version."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch unless it has already been committed."""
        snapshot = self.store.latest()
        if batch_id > snapshot.notes.get("batch_id", -1):
            self.merge(
                batch_df,
                replace(snapshot, notes={**snapshot.notes, "batch_id": batch_id}),
            )
        else:
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(stream_df).foreachBatch(self.process)
