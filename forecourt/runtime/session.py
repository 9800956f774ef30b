"""SparkSession helpers for the CLI and for applications that do not provide their own session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = Lock()
# Maps (session, config key) to the original value, followed by each active override.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Memory, shuffle partitions and the checkpoint folder are left to the cluster config."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit.

    Contexts in different threads may exit in any order; the most recent active override takes precedence.
    """
    token = object()
    try:
        for key, value in settings.items():
            _update_conf_override(spark, key, token, value)
        yield
    finally:
        for key in settings:
            _update_conf_override(spark, key, token, None)


def _update_conf_override(
    spark: SparkSession, key: str, token: object, value: str | None
) -> None:
    """Set the override for ``token``, or remove it if ``value`` is None, then apply the effective value."""
    with _settings_lock:
        values_by_token = _conf_overrides.pop((spark, key), None) or {
            None: spark.conf.get(key, None)
        }
        values_by_token[token] = value
        if value is None:
            del values_by_token[token]
        if len(values_by_token) > 1:
            _conf_overrides[spark, key] = values_by_token
        *_, effective_value = values_by_token.values()
        if effective_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, effective_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently. Wait for all, then return the results or raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
