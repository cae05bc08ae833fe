"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, address: str):
        self.spark = spark
        self.address = address
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(address)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.address}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has_entries(self, pattern: str = "*") -> bool:
        """Return whether any direct child matches the glob pattern."""
        return len(self._matching(pattern)) > 0

    def entries(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of matching direct children, or [] if this path is missing."""
        return sorted(status.getPath().getName() for status in self._matching(pattern))

    def leaves(self) -> Iterator["SharedPath"]:
        """Yield the leaf `COLUMN=VALUE` partitions in reverse order, or this path if it is a leaf."""
        partitions = self.entries("*=*")
        for name in reversed(partitions):
            yield from (self / name).leaves()
        if not partitions and self.exists():
            yield self

    def signature(self) -> tuple[int, int, int]:
        """Return the file count, total size and modification time, for change detection."""
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.address} to {target.address}")

    def _matching(self, pattern: str) -> Sequence:
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return self._files.listStatus(self._path, glob_filter)


class TemporaryFolder(SharedPath):
    """A randomly named temporary directory, the only kind that this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/namepoll-scratch-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
