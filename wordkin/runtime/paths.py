"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopPath:
    """A path, resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        raw_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def parts(self) -> tuple[str, str, str]:
        """Return the URI scheme, authority and absolute path."""
        uri = self._path.toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def n_files(self) -> int:
        """Return the recursive file count of this folder, or 1 for a file."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield each file's name and size from a paginated, non-recursive folder listing."""
        if self._fs.isDirectory(self._path):
            entries = self._fs.listStatusIterator(self._path)
            while entries.hasNext():
                if (entry := entries.next()).isFile():
                    yield entry.getPath().getName(), entry.getLen()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_subfolder(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path, raising ``FileExistsError`` if ``target`` exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def starts_with(self, prefix: bytes) -> bool:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_path = HadoopPath(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)
