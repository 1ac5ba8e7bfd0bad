"""Read and write a folder of many small files as a DataFrame of ``(file_path, content)``.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``. Every input
file must be ingested, so tasks open the files through Arrow's file systems instead.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.scratch import checkpoint_with_metrics, create_scratch_folder
from wordkin.runtime.session import estimate_task_count

FILES_SCHEMA = "file_path string, content binary"
LISTING_SCHEMA = "file_path string, size bigint"

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

NAMES_PER_PAGE = 100_000
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 16 << 20
OPEN_COST_BYTES = 64 << 10


def _resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = HadoopPath(spark, folder).parts()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def _iter_listing_batches(files: Iterator[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    while page := list(islice(files, NAMES_PER_PAGE)):
        yield pa.record_batch(list(zip(*page)), names=["file_path", "size"])


def _list_mounted(spark: SparkSession, root: str) -> DataFrame:
    """List a mounted folder in a task, bypassing Hadoop, which hides files named like checksums."""

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = os.scandir(root) if os.path.isdir(root) else ()
        return _iter_listing_batches(
            (entry.name, entry.stat().st_size) for entry in entries if entry.is_file()
        )

    return spark.range(1, numPartitions=1).mapInArrow(list_files, LISTING_SCHEMA)


def list_remote(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder through Hadoop, writing each page to scratch storage.

    Arrow would load the entire listing into memory.
    """
    listing_path = create_scratch_folder(spark, "listing")
    for page in _iter_listing_batches(HadoopPath(spark, folder).files()):
        spark.createDataFrame(pa.table(page)).coalesce(1).write.parquet(
            listing_path, mode="append"
        )
    return spark.read.schema(LISTING_SCHEMA).parquet(listing_path)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file directly in ``folder`` as binary content. A missing folder yields no rows.

    Listing is sequential and holds one page of names in memory. The listing is checkpointed so that
    retries see the same files, then repartitioned to read the files in parallel.
    """
    filesystem, root = _resolve_filesystem(spark, folder)
    is_mounted = isinstance(filesystem, fs.LocalFileSystem)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["file_path"]
            start, contents, n_bytes = 0, [], 0
            for end, name in enumerate(names.to_pylist(), 1):
                with filesystem.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    contents.append(stream.read())
                n_bytes += len(contents[-1])
                if n_bytes >= BYTES_PER_BATCH or end == len(names):
                    yield pa.record_batch(
                        {"file_path": names[start:end], "content": contents}
                    )
                    start, contents, n_bytes = end, [], 0

    listing_df, metrics = checkpoint_with_metrics(
        _list_mounted(spark, root) if is_mounted else list_remote(spark, folder),
        cost=f"coalesce(sum(size + {OPEN_COST_BYTES}), 0)",
    )
    n_tasks = estimate_task_count(spark, metrics["cost"], BYTES_PER_TASK)
    return listing_df.repartition(n_tasks, "file_path").mapInArrow(
        read_files, FILES_SCHEMA
    )


def write_folder(files_df: DataFrame, folder: str) -> int:
    """Write each row as a file in a new or empty folder and return the file count.

    Task retries are idempotent: they write the same bytes to the same paths.
    """
    if HadoopPath(files_df.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    filesystem, root = _resolve_filesystem(files_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            for path in paths:
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the folder")
            for parent in {posixpath.dirname(f"{root}/{path}") for path in paths}:
                filesystem.create_dir(parent)
            for path, content in zip(paths, batch["content"]):
                with filesystem.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"n_files": [len(paths)]})

    counts_df = files_df.select("file_path", "content").mapInArrow(
        write_files, "n_files bigint"
    )
    return counts_df.agg(F.sum("n_files")).first()[0] or 0
