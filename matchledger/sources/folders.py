"""Directory listing and marker files on any file system Spark is configured for."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toUri().toString()

    def names(self) -> list[str]:
        """List entry names non-recursively. Returns an empty list if the directory is missing."""
        statuses = self._files.exists(self._root) and self._files.listStatus(self._root)
        if not statuses:
            return []
        # One JVM round trip per name would take seconds in a directory with many loads.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        paths_str = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = paths[0].toString().rpartition("/")[0]
        return f",{paths_str[1:-1]}".split(f",{parent}/")[1:]

    def numbers(self, pattern: re.Pattern[str]) -> list[int]:
        """Return the integers that ``pattern`` captures from entry names, in ascending order."""
        return sorted(
            int(match[1]) for match in map(pattern.fullmatch, self.names()) if match
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._hadoop_path(self._root, name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        with closing(
            self._files.create(self._hadoop_path(self._root, name), False)
        ) as stream:
            stream.write(text.encode())

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file. Fails if it already exists."""
        self._files.create(self._hadoop_path(self._root, name), False).close()
