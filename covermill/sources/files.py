"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that is unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def remove_on_exit(self) -> None:
        """Mark this path for deletion on exit. Intended for the application's own temporary files."""
        self._fs.deleteOnExit(self._path)

    def names(self, pattern: str) -> Iterator[str]:
        """Yield the names in this directory that match a glob pattern, in descending order."""
        for status in reversed(self._fs.globStatus((self / pattern)._path)):
            yield status.getPath().getName()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode("utf-8"))

    def create(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: If the file already exists.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._location)
