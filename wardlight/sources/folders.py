"""Storage-agnostic directory operations built on the Hadoop FileSystem API."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory in local or shared storage. No method deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the relative path ``name`` exists (by default, the directory itself)."""
        return self._files.exists(self._resolve(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._resolve(""))

    def names(self) -> list[str]:
        """List the names of the direct children, fetched in bulk to avoid per-entry JVM calls."""
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._resolve(""))
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return [
            path.rpartition("/")[2]
            for path in path_seq.mkString("\0").split("\0")
            if path
        ]

    def matching(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern."""
        statuses = self._files.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in statuses or ())
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_text(self, name: str = "") -> str:
        """Read a small text file at the relative path ``name`` (by default, the path itself)."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small metadata file, failing if it already exists."""
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_dir: str, name: str) -> None:
        """Atomically rename a staging directory to ``name``, failing if the target exists."""
        self._files.mkdirs(self._resolve(name).getParent())
        if self.exists(name) or not self._files.rename(
            self._resolve(staging_dir), self._resolve(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
