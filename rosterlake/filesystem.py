"""Small-file operations through the Hadoop FileSystem API, supporting any location Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def folder_until_exit(self, parent: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
        folder = self._new_folder(parent)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
        folder = self._new_folder(parent)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern, keyed by file name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._matches(pattern)
        }

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others, or None if nothing matches."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at ``location``."""
        return self._fs.exists(self._path(location))

    def qualified(self, location: str) -> str:
        """Return ``location`` as a fully qualified path, independent of the working directory."""
        path = self._path(location)
        return path.getFileSystem(self._fs.getConf()).makeQualified(path).toString()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file by writing a temporary file and renaming it, so readers never see a partial write."""
        stream = self._fs.create(self._path(f"{path}.draft"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.draft", path)

    def _new_folder(self, parent: str) -> str:
        folder = f"{parent.rstrip('/')}/rosterlake-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        return folder

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
