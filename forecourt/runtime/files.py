"""File system utilities for any Hadoop-compatible storage accessible from the Spark session."""

from __future__ import annotations

from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def strip_scheme(path: str) -> PurePosixPath:
    """Strip the scheme and leading slashes from a qualified path so that paths can be compared."""
    return PurePosixPath(path.split(":", 1)[1].lstrip("/"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path :func:`glob_paths` would list, or None, without fetching the others from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Never overwrites an existing file."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder within the same file system. Never overwrites an existing path."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {new_path}.")


class ManagedFolder:
    """A uniquely named temporary folder. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/forecourt-{uuid4().hex}"
        self._storage, self._target = _get_fs_and_path(spark, self.path)
        self._storage.mkdirs(self._target)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._storage.delete(self._target, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._storage.deleteOnExit(self._target)
