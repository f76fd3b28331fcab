"""Folder and small-file operations on any file system supported by Spark."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a file system with atomic renames: a local disk, HDFS or a hierarchical object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, then atomically rename it to ``name``. Fail if ``name`` already exists."""
        staging_path = self._child(f"_draft-{uuid.uuid4().hex}")
        yield staging_path.toString()
        if self.has(name) or not self._fs.rename(staging_path, self._child(name)):
            raise FileExistsError(f"{self._child(name)} was written by another job")

    def create_text(self, name: str, text: str) -> None:
        with self.drafting(name) as staging_path, closing(
            self._fs.create(self._new_path(staging_path), False)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def remove_on_exit(self) -> None:
        """Delete the folder at application exit. Use only for folders created by this run."""
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately. Use only for folders created by this run."""
        self._fs.delete(self._path, True)
