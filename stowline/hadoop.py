"""Directory operations on any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URL that Spark can read and write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The fully qualified URL, including the scheme, which resolves the same on every node."""
        return self._files.makeQualified(self._path).toString()

    def find(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob; empty if the directory does not exist."""
        url = self.url
        escaped_url = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", url)
        matches = (
            self._files.globStatus(self._as_path(f"{escaped_url}/{pattern}")) or ()
        )
        return [match.getPath().toString().removeprefix(f"{url}/") for match in matches]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def rename(self, destination: str) -> None:
        """Rename the directory. The destination must not already exist."""
        target = self._as_path(destination)
        if self._files.exists(target):
            raise FileExistsError(destination)
        if not self._files.rename(self._path, target):
            raise OSError(f"cannot rename {self.url} to {destination}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        self._files.delete(self._path, True)
