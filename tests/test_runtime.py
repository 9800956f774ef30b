"""Tests for scratch storage, small-file I/O and session helpers."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from zipfile import ZipFile

import pytest

from forecourt.runtime import files
from forecourt.runtime.scratch import materialise, scratch_scope, get_shared_folder
from forecourt.runtime.session import run_concurrently, session_settings
from forecourt.runtime.shipping import ship_package
from tests.support import get_file_mtimes, values


def test_materialise_writes_to_shared_folder(spark):
    materialised_df = materialise(spark.range(3))
    assert values(materialised_df, "id") == [0, 1, 2]
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir"))
        for path in get_file_mtimes(materialised_df)
    )


def test_raises_on_cluster_without_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: get_file_mtimes(materialise(spark.range(3)))
        )
    assert scoped_files and not any(Path(path).exists() for path in scoped_files)
    assert unscoped_df.count() == 3


def test_create_file_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "state.json")
    files.create_file(spark, path, b"first")
    with pytest.raises(FileExistsError):
        files.create_file(spark, path, b"second")
    assert files.read_bytes(spark, path) == b"first"


def test_package_is_shipped_once_from_shared_folder(spark):
    with scratch_scope(spark):
        ship_package(spark)
    ship_package(spark)
    (archive_path,) = [urlparse(uri).path for uri in spark.sparkContext.listFiles]
    assert archive_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert "forecourt/runtime/shipping.py" in ZipFile(archive_path).namelist()


def test_session_settings_are_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_settings


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
