"""Helpers for processing Arrow batches in tasks: batch size limits and vectorised index operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from forecourt.runtime.shipping import ship_package

BATCH_BYTES = 1 << 20


def configure_workers(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> None:
    """Ship this package to the Python workers and cap the session's Arrow batch size at ``batch_bytes``.

    A task's intermediate arrays are many times larger than its input text, so the batch size bounds
    worker memory usage. The setting is read at execution time, so it is not restored afterwards.
    """
    ship_package(spark)
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > batch_bytes:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_group_start(*columns)), len(columns[0]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total weight of at most ``limit`` excluding its last element."""
    offsets = group_offsets(lengths_to_offsets(weights)[:-1] // limit)
    return map(slice, offsets[:-1], offsets[1:])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``keys`` so that no group spans two batches.

    Unlike ``applyInArrow``, this can yield thousands of small groups in a single batch.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(*[combined[key].to_numpy() for key in keys])[
            -2
        ]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
