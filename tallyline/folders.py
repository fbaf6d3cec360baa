"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Supports listing and creation, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def labels(self, column: str) -> list[str]:
        """Return the sorted partition values of the ``column=value`` subdirectories."""
        return [
            name.partition("=")[2]
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._file_system.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _child(self, name: str):
        return self._hadoop_path.suffix(f"/{name}")

    def create_once(self, write_fn: Callable[[str], None]) -> ScratchDirectory | None:
        """Create and populate the directory atomically; do nothing and return None if it already exists.

        ``write_fn`` writes to a hidden sibling staging directory, which is then renamed. Like Spark's
        streaming checkpoints, this requires a file system with atomic renames.
        """
        if self.exists():
            return None
        staging_dir = ScratchDirectory(
            self.spark, self._hadoop_path.getParent().toString(), "_pending"
        )
        try:
            write_fn(staging_dir.path)
            staging_dir.move_to(self)
        except BaseException:
            staging_dir.remove()
            raise
        return staging_dir


class ScratchDirectory(Folder):
    """A uniquely named directory created by this run. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(
                f"could not commit {target.path}; is another job writing there?"
            )
        self.path, self._hadoop_path = target.path, target._hadoop_path

    def move_out(self, name: str, target: str) -> None:
        """Move the named file or subdirectory to ``target``."""
        destination = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(target)
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(self._child(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
