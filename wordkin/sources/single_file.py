"""Merge part files into a single file in parallel, with each task writing its own byte range."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.session import estimate_task_count

# Byte ranges are aligned to this size so that no two machines write to the same page.
STRETCH_BYTES = 32 << 20


def is_mounted(path: HadoopPath) -> bool:
    """Check if ``path`` is on a mounted file system, which supports random-access writes."""
    return path.parts()[0] == "file"


def merge_part_files(
    spark: SparkSession, parts: HadoopPath, folder: HadoopPath
) -> None:
    """Concatenate the part files in ``parts`` into one new part file in ``folder``.

    Both paths must be on a mounted file system. The output is written to a temporary file and
    renamed once complete. Task retries are idempotent.
    """
    part_files = sorted(file for file in parts.files() if file[0].startswith("part-"))
    offsets = [0, *accumulate(size for _, size in part_files)]
    total_bytes = offsets[-1]
    temp_path = folder / f"_draft-{uuid.uuid4().hex}"
    source_dir = parts.parts()[2]
    target_path = temp_path.parts()[2]

    def read_range(start: int, stop: int) -> Iterator[bytes]:
        for (name, _), (part_start, part_end) in zip(part_files, pairwise(offsets)):
            if part_start < stop and start < part_end:
                with open(f"{source_dir}/{name}", "rb") as part_file:
                    part_file.seek(max(start - part_start, 0))
                    yield part_file.read(min(stop, part_end) - max(start, part_start))

    def copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            with open(target_path, "r+b") as target_file:
                target_file.seek(start)
                n_bytes = sum(
                    map(target_file.write, read_range(start, start + STRETCH_BYTES))
                )
            yield pa.record_batch({"n_bytes": [n_bytes]})

    folder.make_folder()
    with open(target_path, "xb") as temp_file:
        temp_file.truncate(total_bytes)
    range_starts_df = spark.range(
        0,
        total_bytes,
        STRETCH_BYTES,
        estimate_task_count(spark, total_bytes, STRETCH_BYTES),
    )
    copied_bytes = (
        range_starts_df.mapInArrow(copy_ranges, "n_bytes bigint")
        .agg(F.sum("n_bytes"))
        .first()[0]
        or 0
    )
    if copied_bytes != total_bytes:
        raise OSError(f"copied {copied_bytes} of the {total_bytes} bytes in {parts}")
    temp_path.move_to(folder / f"part-00000-{uuid.uuid4()}-c000.txt")
