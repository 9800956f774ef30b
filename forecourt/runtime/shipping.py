"""Distributes this package to the Python workers of clusters where it is not installed."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from forecourt.runtime.files import create_file
from forecourt.runtime.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package sources to all current and future executors, once per application.

    Does nothing if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        zip_path = (
            f"{get_application_folder(spark).path}/{_PACKAGE_DIR.name}_sources.zip"
        )
        create_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
