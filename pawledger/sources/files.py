"""Small-file I/O and directory listings on any file system that the Spark session can access."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for a location's Hadoop file system. Never overwrites files and deletes only its own temp files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def matches(self, pattern: str) -> int:
        """Count the files and directories matching a glob pattern, without fetching their names."""
        statuses = self._system.globStatus(self._path(pattern))
        return 0 if statuses is None else len(statuses)

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. If several writers race for the same path, only one succeeds."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.getUri().getScheme() == "file":
            # A local rename would overwrite a concurrent writer's file. A hard link fails if the target exists.
            try:
                os.link(
                    *(
                        self._system.makeQualified(hadoop_path).toUri().getPath()
                        for hadoop_path in (temp_path, target_path)
                    )
                )
            finally:
                self._system.delete(temp_path, False)
        elif not self._system.rename(temp_path, target_path):
            raise (
                FileExistsError(f"{path} exists already")
                if self.exists(path)
                else OSError(f"Cannot create {path}")
            )
