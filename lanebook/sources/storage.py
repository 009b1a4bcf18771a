"""File system utilities for any storage that Spark can read: HDFS, object stores or local disk."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"

# URIs of the files and folders created by this process. Nothing outside these paths is ever deleted.
_made_here: set[str] = set()


@dataclass(frozen=True)
class StoragePath:
    """A path or URI, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> "StoragePath":
        return StoragePath(self.spark, posixpath.join(self.uri, child))

    def _resolve(self):
        path = getattr(self.spark._jvm, _HADOOP_PATH)(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _matches(self, pattern: str):
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def absolute_uri(self) -> str:
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def changed_at(self) -> float:
        """Return the modification time in epoch seconds, according to the storage system's clock."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime() / 1000

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this folder that match a glob, or an empty list if the folder is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob, or ``None``."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def count_changed_since(self, timestamp: float, pattern: str) -> int:
        """Count the glob matches modified after ``timestamp``, in epoch seconds as returned by ``changed_at``."""
        return sum(
            status.getModificationTime() / 1000 > timestamp
            for status in self._matches(pattern)
        )

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.uri)
        _made_here.add(self.uri)

    def touch(self) -> None:
        """Create or overwrite an empty file in a folder created by this process."""
        self._require_made_here()
        file_system, path = self._resolve()
        file_system.create(path, True).close()

    def unique_child(self, prefix: str) -> "StoragePath":
        """Return a unique child path and register it as owned by this process, without creating it."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        _made_here.add(child.uri)
        return child

    def is_made_here(self) -> bool:
        """Return whether this process created the path or its parent folder."""
        return self.uri in _made_here or posixpath.dirname(self.uri) in _made_here

    def remove(self) -> None:
        """Delete a file or folder created by this process. Raises ``PermissionError`` for any other path."""
        self._require_made_here()
        file_system, path = self._resolve()
        file_system.delete(path, True)
        prefix = f"{self.uri}/"
        _made_here.difference_update(
            [self.uri], [uri for uri in list(_made_here) if uri.startswith(prefix)]
        )

    def _require_made_here(self) -> None:
        if not self.is_made_here():
            raise PermissionError(f"{self.uri} was not made by this process")

    def new_folder(self, prefix: str, *, remove_at_exit: bool = False) -> "StoragePath":
        """Create a uniquely named subfolder, optionally deleting it when the Spark application exits."""
        folder = self.unique_child(f"{prefix}-")
        file_system, path = folder._resolve()
        file_system.mkdirs(path)
        if remove_at_exit:
            file_system.deleteOnExit(path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["StoragePath"]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        folder = self.new_folder(prefix)
        try:
            yield folder
        finally:
            folder.remove()
