"""Basic file operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import fnmatch
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A path on the cluster's shared storage."""

    def __init__(
        self, spark: SparkSession, path: str, parent: StoragePath | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Reuse the parent's Path class and FileSystem to avoid several JVM round trips.
        self._parse = parent._parse if parent else spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._parse(self.path)
        if parent:
            self._fs = parent._fs
        else:
            self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}", self)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def mounted_path(self) -> str | None:
        """Return the local path that tasks can open directly, or ``None`` for remote storage."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the paths under this directory that match ``pattern`` segment by segment."""
        matches = [self]
        for segment in pattern.split("/"):
            directories = [path for path in matches if path._fs.isDirectory(path._path)]
            matches = [
                parent / name
                for parent in directories
                for name in fnmatch.filter(parent.names(), segment)
            ]
        return matches

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def write_text(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def new_subfolder(self, label: str) -> OwnedDirectory:
        """Return a unique subdirectory path prefixed with ``label``."""
        return OwnedDirectory(self, label)


class OwnedDirectory(StoragePath):
    """A uniquely named directory owned by this process. Only this path type supports deletion."""

    def __init__(self, parent: StoragePath, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}", parent)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
