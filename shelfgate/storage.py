"""File system operations on any storage accessible to Spark, using Spark's credentials."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the matching paths, sorted."""
        statuses = self._system.globStatus(self._path) or ()
        return sorted(status.getPath().toString() for status in statuses)

    def move_to(self, target: Location) -> None:
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self._path} to {target._path}")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_temporary_child(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits."""
        path = f"{self._path}/{prefix}-{generate_unique_name()}"
        child_path = Location(self._spark, path)._path
        self._system.mkdirs(child_path)
        self._system.deleteOnExit(child_path)
        return path


class WorkFolder(Location):
    """A uniquely named folder owned by this run, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{generate_unique_name()}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, then move it to `path` on success.

    Existing content is moved to a sibling `_superseded` folder rather than deleted, so it stays
    intact if the job is interrupted at any point.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    version = f"{name}-{generate_unique_name()}".replace("=", "-")
    staging_path = f"{parent}{separator}_staging/{version}"
    yield staging_path

    target = Location(spark, path)
    if not target.exists():
        Location(spark, staging_path).move_to(target)
        return
    backup = Location(spark, f"{parent}{separator}_superseded/{version}")
    target.move_to(backup)
    try:
        Location(spark, staging_path).move_to(target)
    except Exception:
        backup.move_to(target)
        raise
