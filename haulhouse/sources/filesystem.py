"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper for the file system at ``location``, using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch the paths as a single string, because one JVM call per entry is slow for large directories.
        entries = self._files.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rsplit("/", 1)[-1] for path in listing.splitlines()]

    def size_of(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a directory. The target must not already exist."""
        self.make_folder(target.rsplit("/", 1)[0])
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write the chunks to a file in order, overwriting any existing content."""
        with closing(self._files.create(self._path(path))) as stream:
            for chunk in chunks:
                stream.write(chunk)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory that readers of ``parent`` ignore, and delete it on exit."""
        temp_dir = f"{parent}/_pending-{uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)


def write_json(spark: SparkSession, path: str, document: Mapping[str, object]) -> None:
    """Write a document as a single-line JSON object, overwriting any existing file."""
    FileSystem(spark, path).write(path, [json.dumps(document).encode(), b"\n"])
