"""Access small metadata files on Spark's configured storage (HDFS, object store or local disk)."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def matches(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._resolve(name))

    def modified_at(self, name: str) -> datetime:
        """Return an entry's last modification time in UTC."""
        epoch_ms = self._file_system.getFileStatus(
            self._resolve(name)
        ).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)

    def bytes_held(self) -> int:
        return self._file_system.getContentSummary(self._root).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename within this file system. Both are full paths, and the target must not exist."""
        source_path = self._path_class(source)
        target_path = self._path_class(target)
        self._file_system.mkdirs(target_path.getParent())
        if self._file_system.exists(target_path) or not self._file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"Cannot rename {source} to {target}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Returns False if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._resolve(name)
        return not self._file_system.exists(target_path) and self._file_system.rename(
            temp_path, target_path
        )

    def _resolve(self, name: str):
        return self._path_class(self._root, name)

    def _glob(self, pattern: str):
        return self._file_system.globStatus(self._resolve(pattern)) or []
