"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime.files import ManagedFolder

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, ManagedFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def get_application_folder(spark: SparkSession) -> ManagedFolder:
    """Get or create this application's subfolder of the shared folder. It is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedFolder(spark, get_shared_folder(spark))
        folder.remove_on_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, cleaned up with the enclosing scope or, if there is none, on application exit."""
    return f"{(_scope.get() or get_application_folder(spark)).path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running streams do not accumulate it."""
    folder = ManagedFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back to truncate its lineage.

    Parquet is used instead of ``checkpoint()`` because it supports column pruning and gives the
    optimizer an accurate size when deciding whether to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
