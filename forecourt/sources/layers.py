"""Layer folders that downstream consumers read by path, with any Parquet reader or as a file stream."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import files

WRITE_ID = "write_id"


def new_write_folder(parent: str) -> str:
    """Return a unique Hive-style path under ``parent``, so that readers and the catalog treat it as a partition."""
    return f"{parent}/{WRITE_ID}=w{uuid4().hex}"


class LayerFolder:
    """The folder ``root/name``, which contains only the active partitions of a layer.

    Partitions are staged under ``root/aside`` and moved in once they are committed to the manifest. Replaced
    partitions are moved back there intact, and cleanup is left to the owner's retention policy.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.path = f"{root}/{name}"
        self._aside = f"{root}/aside/{name.replace('/', '_')}"
        self._spark = spark

    def write(self, df: DataFrame) -> str:
        """Write a new partition to the staging area and return the path it will have once published."""
        partition_path = new_write_folder(self.path)
        df.write.parquet(self._set_aside(partition_path), compression="snappy")
        return partition_path

    def owns(self, path: str) -> bool:
        """Return whether ``path`` is a partition of this layer rather than adopted external data."""
        return path.startswith(f"{self.path}/{WRITE_ID}=")

    def show(self, paths: Collection[str]) -> None:
        """Idempotently sync the folder to ``paths``. Old partitions are moved out first to avoid duplicate rows."""
        published_paths = self._shown()
        for path in published_paths.difference(paths):
            files.move(self._spark, path, self._set_aside(path))
        for path in filter(self.owns, paths):
            if path not in published_paths:
                files.move(self._spark, self._set_aside(path), path)

    def locate(self, paths: Sequence[str]) -> list[str]:
        """Resolve each path to its current location, which is still staging if a job stopped before :meth:`show`."""
        published_paths = self._shown()
        return [
            (
                path
                if path in published_paths or not self.owns(path)
                else self._set_aside(path)
            )
            for path in paths
        ]

    def _shown(self) -> set[str]:
        return set(files.glob_paths(self._spark, f"{self.path}/{WRITE_ID}=*"))

    def _set_aside(self, path: str) -> str:
        return self._aside + path.removeprefix(self.path)
