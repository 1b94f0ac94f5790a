"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on one of the session's Hadoop file systems. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves independently of the Spark configuration."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden ones."""
        if not self._files.exists(self._path):
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._path_type(self._path, name))

    def move_to(self, path: str) -> None:
        """Move the directory within the same file system. The target path must not exist."""
        target_path = self._path_type(str(path))
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise FileExistsError(f"{path} is in the way")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the directory."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not already exist."""
        staging_path = self._path_type(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_type(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            staging_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else"
            )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete it recursively on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    folder = HadoopFolder(spark, path)
    folder.create()
    try:
        yield path
    finally:
        folder._files.delete(folder._path, True)
