"""Hadoop file system operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def address(self, name: str) -> str:
        """Return a file's fully qualified URI, including the file system scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self / name)).toUri().toString()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def children(self, name: str) -> list[str]:
        """List a subdirectory in name order, excluding Spark marker files and hidden files."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._hadoop_path(self / name))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        if self.exists(name):
            return False
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.rename(temp_path, target_path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the block exits."""
        temp_dir = self / f"tillhouse-{uuid.uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._files.delete(self._hadoop_path(temp_dir), True)
