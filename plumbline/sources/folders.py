"""File system operations that Spark's readers and writers don't provide. None deletes data."""

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on any file system supported by the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def matches(self, pattern: str) -> list["Folder"]:
        """Return the entries that match a glob pattern."""
        file_system, path = (self / pattern)._resolve()
        entries = file_system.globStatus(path) or []
        return [Folder(self.spark, entry.getPath().toString()) for entry in entries]

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(entry.path.rpartition("/")[2] for entry in self.matches(pattern))

    def new_stage(self) -> "Folder":
        """Return a unique staging path under this directory that Spark's readers ignore."""
        return self / f"_staged-{uuid.uuid4().hex}"

    def publish_as(self, target: "Folder") -> None:
        """Commit this directory by renaming it to ``target``, which must not exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"cannot publish {self.path} as {target.path}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
