"""Versioned Parquet tables with atomic multi-table commits.

A commit writes its data to new folders and then publishes a small manifest listing the folders of
every table. Until then readers see the previous version, so an interrupted job never exposes a
partial write. A store supports one writer at a time and never deletes data.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordkin.runtime.paths import HadoopPath
from wordkin.runtime.threads import map_concurrently


def _get_manifest_path(spark: SparkSession, root: str, version: int) -> HadoopPath:
    return HadoopPath(spark, f"{root}/versions/{version:010d}.json")


@dataclass(frozen=True)
class TableWrite:
    """Rows to add to a table as a new layer (data folder).

    The new layer replaces those listed in ``merged``, or all layers if ``replace`` is set. With
    ``layer_per``, a separate layer is written for each distinct value of that column.
    """

    table: str
    rows: DataFrame
    replace: bool = False
    partition_by: tuple[str, ...] = ()
    merged: tuple[str, ...] = ()
    layer_per: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """A store's tables and metadata (``notes``) at one version. Version 0 is the empty store."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, dict[str, Any]]
    notes: dict[str, Any]

    def folders(self, table: str) -> list[str]:
        """Return a table's layer folders relative to the store root, oldest first."""
        return self.tables[table]["folders"] if table in self.tables else []

    def read(self, table: str, folders: list[str] | None = None) -> DataFrame:
        """Read all layers of a table, or only those in ``folders`` if given."""
        if table not in self.tables:
            raise FileNotFoundError(
                f"{self.root} has no table {table} at version {self.version}"
            )
        schema = StructType.fromJson(self.tables[table]["schema"])
        layers = self.folders(table) if folders is None else folders
        if not layers:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{layer}" for layer in layers)
        )

    def size(self, folder: str) -> int:
        """Return the size of a layer in bytes."""
        return HadoopPath(self.spark, f"{self.root}/{folder}").size()

    def commit(self, *writes: TableWrite, **notes: Any) -> Snapshot:
        """Commit the next version, carrying over unchanged tables and metadata.

        Raises ``FileExistsError`` if this is no longer the latest version.
        """
        version = self.version + 1

        def write_layers(write: TableWrite) -> list[str]:
            folder = f"data/{write.table}-{version}-{uuid.uuid4().hex}"
            path = f"{self.root}/{folder}"
            if write.layer_per is None:
                write.rows.write.partitionBy(*write.partition_by).parquet(path)
                return [folder]
            keyed_df = write.rows.selectExpr("*", f"{write.layer_per} AS of")
            keyed_df.write.partitionBy("of").parquet(path)
            names = HadoopPath(self.spark, path).names()
            return [f"{folder}/{name}" for name in names if name.startswith("of=")]

        tables = dict(self.tables)
        for write, new_folders in zip(
            writes, map_concurrently(self.spark, write_layers, writes)
        ):
            existing_folders = [] if write.replace else self.folders(write.table)
            retained_folders = [
                folder for folder in existing_folders if folder not in write.merged
            ]
            schema = write.rows.schema.jsonValue()
            tables[write.table] = {
                "schema": schema,
                "folders": retained_folders + new_folders,
            }
        manifest = {"tables": tables, "notes": {**self.notes, **notes}}
        _get_manifest_path(self.spark, self.root, version).publish_text(
            json.dumps(manifest)
        )
        return Snapshot(self.spark, self.root, version, **manifest)


class VersionedStore:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        names = HadoopPath(spark, f"{root}/versions").names()
        stems = (name.removesuffix(".json") for name in names)
        self._seen = max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def at(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.spark, self.root, version, tables={}, notes={})
        manifest = json.loads(
            _get_manifest_path(self.spark, self.root, version).read_text()
        )
        return Snapshot(self.spark, self.root, version, **manifest)

    def latest(self) -> Snapshot:
        while _get_manifest_path(self.spark, self.root, self._seen + 1).exists():
            self._seen += 1
        return self.at(self._seen)

    def foreign_names(self) -> list[str]:
        """Return the names of entries in the root folder that the store does not manage."""
        return sorted(
            {*HadoopPath(self.spark, self.root).names()} - {"data", "versions"}
        )

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest version, for a retention job to delete."""
        snapshot = self.latest()
        referenced_names = {
            folder.split("/")[1]
            for table in snapshot.tables
            for folder in snapshot.folders(table)
        }
        names = HadoopPath(self.spark, f"{self.root}/data").names()
        return [
            f"{self.root}/data/{name}" for name in names if name not in referenced_names
        ]
