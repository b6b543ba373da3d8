"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can read and write.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Write option that skips the _SUCCESS marker, for outputs whose completion is tracked elsewhere.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Paths created by this application. No other paths are ever deleted.
_MADE_HERE: set[str] = set()


class Folder:
    """A folder on any file system that the session supports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_of(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        return [self._relative(status) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last matching path, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return self._relative(statuses[len(statuses) - 1]) if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")
        _MADE_HERE.add(f"{self.path}/{name}")

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique subfolder name that the caller can write to and later ``discard``."""
        name = f"{prefix}{uuid4().hex}"
        _MADE_HERE.add(f"{self.path}/{name}")
        return name

    def discard(self, name: str) -> None:
        """Delete a path only if this application created it or its top-level subfolder."""
        if f"{self.path}/{name.partition('/')[0]}" in _MADE_HERE:
            self._system.delete(self._child(name), True)
            _MADE_HERE.discard(f"{self.path}/{name}")

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._system.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._system.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._child(f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(child)
        return child

    def _child(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")
