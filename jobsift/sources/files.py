"""Hadoop file system operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "*?[]{}"


class StorageDirectory:
    """A directory on shared storage. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if set(path) & set(_GLOB_CHARACTERS):
            raise ValueError(f"{path!r} must not contain any of {_GLOB_CHARACTERS}")
        jvm = spark.sparkContext._jvm
        self._hadoop_path = jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def glob(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in ascending order."""
        return [self._name(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return self._name(matches[len(matches) - 1]) if matches else None

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def touch(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._resolve(name), epoch_millis, -1)

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.publish_bytes(name, content.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` rather than overwriting."""
        if self.has(target):
            raise FileExistsError(self / target)
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"cannot move {self / source} to {self / target}")

    def delete(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths that the caller created."""
        self._fs.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self / name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._resolve(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")
