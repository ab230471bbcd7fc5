"""Path utilities for marker and manifest files on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, _HADOOP_PATH)(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds(self, other: HadoopPath) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other.path}/".startswith(f"{self.path.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def first_data_file(self) -> str | None:
        """Return the name of the first non-hidden file at or below this path, if any."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        files = self._system.listFiles(self._path, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def hidden(self) -> Iterator[HadoopPath]:
        """Yield the topmost entries below this directory that Spark's readers skip as hidden."""
        parent_glob = self
        while len(self._system.globStatus((parent_glob / "*")._path)):
            for status in self._system.globStatus((parent_glob / "[_.]*")._path):
                if (name := status.getPath().getName()).startswith(
                    "."
                ) or "=" not in name:
                    yield HadoopPath(self._spark, status.getPath().toString())
            parent_glob = parent_glob / "[^_.]*"

    @property
    def name(self) -> str:
        return self._path.getName()

    def touch(self) -> None:
        self._system.create(self._path, True).close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = HadoopPath(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on temporary directories the caller has just created."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)


def scratch_area(spark: SparkSession) -> HadoopPath:
    """Return the temporary directory (``hadoop.tmp.dir``) on the session's default file system."""
    return HadoopPath(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def require_no_path_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ``ValueError`` if overwriting the output path would delete one of the job's inputs."""
    target = HadoopPath(spark, output)
    for path in inputs:
        if target.holds(HadoopPath(spark, path)):
            raise ValueError(f"writing to {output} would replace the input {path}")
