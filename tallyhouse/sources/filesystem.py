"""Directory and JSON metadata helpers for any file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store directory, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the scheme, as required by a catalog."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def unique_child(self, prefix: str) -> Folder:
        """Return a uniquely named subdirectory without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a temporary subdirectory and delete it if the block succeeds.

        On failure it is retained, since its contents may be needed for recovery or debugging.
        """
        child = self.unique_child(prefix)
        child.create()
        yield child
        fs, path = child._resolve()
        fs.delete(path, True)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            fs.mkdirs(path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def modified_ms(self) -> int:
        """Return the modification time in epoch milliseconds."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime()

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        fs, glob_path = (self / pattern)._resolve()
        return sorted(status.getPath().getName() for status in fs.globStatus(glob_path))

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted partition values from the ``column=value`` subdirectories."""
        return [name.partition("=")[2] for name in self.children(f"{column}=*")]

    def read_parquet(
        self, ddl: str, column: str, partition_filter: Callable[[str], bool]
    ) -> DataFrame:
        """Read a Parquet table, pruning with ``partition_filter`` if it is partitioned by ``column``.

        A DataFrame filter would also prune partitions, but only after Spark had listed all their files.
        """
        reader = self.spark.read.schema(ddl)
        values = self.partition_values(column)
        if all(map(partition_filter, values)):
            return reader.parquet(self.path)
        paths = [
            (self / f"{column}={value}").path
            for value in values
            if partition_filter(value)
        ]
        return reader.option("basePath", self.path).parquet(*paths)

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict[str, Any]) -> None:
        """Write a JSON metadata file to this directory."""
        self.write_file(name, json.dumps(metadata).encode())

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a JSON metadata file, returning None if it is missing or partially written."""
        fs, path = (self / name)._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, _PATH_CLASS)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
