"""Paths on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path for listings and small text files. Use Spark for bulk data I/O."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return file_system, file_system.makeQualified(path)

    def absolute(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._open()[1].toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._open()[1].toString()

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def modified(self) -> datetime:
        file_system, path = self._open()
        mtime_ms = file_system.getFileStatus(path).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, UTC)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        file_system, path = (self / pattern)._open()
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in file_system.globStatus(path) or []
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def read_text(self) -> str:
        file_system, path = self._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. The target must not exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        file_system, path = temp_file._open()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename the file or directory. The target must not exist."""
        file_system, path = self._open()
        if target.exists() or not file_system.rename(path, target._open()[1]):
            raise FileExistsError(target.path)


def arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path, for use on executors."""
    path = uri.removeprefix("file://").removeprefix("file:")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
