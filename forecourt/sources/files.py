"""Small-file operations on any file system accessible through the cluster's Hadoop config."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return sorted names matching a ``*`` glob, fetched from the JVM as a single string."""
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        name_regex = "[^/,]*".join(map(re.escape, pattern.split("*")))
        return sorted(set(re.findall(f"/({name_regex})(?=,|}}$)", joined_paths)))

    def make_folder(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._fs.mkdirs(self._path(name))

    def touch(self, name: str) -> None:
        """Create an empty file; fail if the path already exists."""
        self._fs.create(self._path(name), False).close()


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path_class(self.uri))
        self._fs.deleteOnExit(self._path_class(self.uri))

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path_class(self.uri), True)
        self._fs.cancelDeleteOnExit(self._path_class(self.uri))
