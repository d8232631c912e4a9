"""Helpers for small files and directories on any Hadoop-compatible file system: local, HDFS or cloud storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same directory in every process."""
        return self._fs.makeQualified(self._at("")).toUri().toString()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by writing and renaming a temporary file. Return False if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._fs.rename(temp_path, self._at(name)):
            return True
        self._fs.delete(temp_path, False)
        return False

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Workspace(Folder):
    """A directory that allocates unique subdirectories and only allows deleting paths it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own: set[str] = set()

    def fresh_name(self) -> str:
        name = uuid.uuid4().hex
        self._own.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is, or is inside, a subdirectory allocated by this instance."""
        path_parts = name.split("/")
        return path_parts[0] in self._own and ".." not in path_parts

    def remove_own(self, name: str) -> None:
        if not self.owns(name):
            raise PermissionError(f"{self.path}/{name} was not made by this run.")
        self._fs.delete(self._at(name), True)
