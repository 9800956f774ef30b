"""Persistent warehouse state: the watermark and the folders that make up each table."""

from __future__ import annotations

import json
import threading
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from forecourt.runtime import files

_update_lock = threading.Lock()


class Manifest:
    """A small dictionary stored as versioned JSON files. The latest version is the current state.

    Jobs write data to new folders first, then commit those paths here atomically, so a job that stops
    before committing makes no changes visible to readers. Threads may share a warehouse, but only
    one process should write to it at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._folder = f"{self.root}/_manifest"
        self._last_read: dict[str, Any] | None = None

    def read(self) -> dict[str, Any]:
        """Return the current state. The folder is listed only if the cached state is missing or stale."""
        state = self._last_read
        if state is None or files.exists(self.spark, self._path(state["serial"] + 1)):
            latest = files.last_glob_match(self.spark, f"{self._folder}/*.json")
            state = self._last_read = (
                json.loads(files.read_bytes(self.spark, latest))
                if latest
                else {"serial": 0}
            )
        return state

    def update(self, changes: Mapping[str, Any]) -> None:
        """Commit ``changes`` atomically as a new manifest version."""
        with _update_lock:
            state = {**self.read(), **changes}
            state["serial"] += 1
            state_json = json.dumps(state, indent=1)
            files.create_file(
                self.spark, self._path(state["serial"]), state_json.encode()
            )
            self._last_read = json.loads(state_json)

    def _path(self, serial: int) -> str:
        return f"{self._folder}/{serial:012d}.json"
