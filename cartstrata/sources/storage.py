"""File system operations that DataFrame readers and writers don't provide.

They use the session's Hadoop configuration, so they work on any file system that Spark can read.
"""

from __future__ import annotations

from posixpath import basename, dirname
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders created by this run. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


class StorageEntry(NamedTuple):
    """A file or folder. ``encoded_name`` is URL-encoded, as in Spark's ``_metadata`` column."""

    name: str
    encoded_name: str
    path: str
    size: int


class Storage:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, path: str) -> list[StorageEntry]:
        """List a folder or a single file, sorted by name, skipping names Spark treats as hidden."""
        if not self.exists(path):
            return []
        listing = []
        for status in self._fs.listStatus(self._path(path)):
            child = status.getPath()
            child_path = child.toString()
            encoded_path = child.toUri().getRawPath()
            listing.append(
                StorageEntry(
                    basename(child_path),
                    basename(encoded_path),
                    child_path,
                    status.getLen(),
                )
            )
        return sorted(
            entry for entry in listing if not entry.name.startswith(("_", "."))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of everything in a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def remove_own(self, path: str) -> bool:
        """Delete ``path`` only if it is, or is inside, an :class:`OwnedFolder` of this run."""
        folder = self.absolute(path)
        while folder not in _own_folders and folder != dirname(folder):
            folder = dirname(folder)
        return folder in _own_folders and self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_path = self._path(f"{dirname(path)}/.draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)


class OwnedFolder(Storage):
    """A uniquely named folder created by this run. Only owned folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._own = self._path(self.path)
        self._fs.mkdirs(self._own)
        _own_folders.add(self.absolute(self.path))

    def remove(self) -> None:
        self._fs.delete(self._own, True)
        _own_folders.discard(self.absolute(self.path))

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._own)
