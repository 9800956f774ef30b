"""Substring deduplication that finds repeated passages in a corpus by doubling the window length.

A window of words can only repeat if all shorter windows inside it do, so only the first level scans the whole
corpus, using short windows. Each later level doubles the length and scans only the spans in which every window
of the previous level was repeated. The search stops when no spans remain or the target length is reached.

Each level shuffles fingerprints and positions, never the window text. These are packed into one binary payload per
batch and bucket, at about seven bytes per window. A batch emits a fingerprint at most twice and resolves further
duplicates locally, so very common passages do not skew the buckets. Intermediate levels use short fingerprints,
since a collision only keeps an extra candidate. The final level compares 96 bits in addition to the bucket id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, octet_length, struct

from forecourt.llm.batches import (
    group_offsets,
    lengths_to_offsets,
    configure_workers,
    ranges,
    is_group_start,
)
from forecourt.llm.frames import (
    join_annotations,
    pack_with_key,
    checkpoint_and_clean_shuffle,
)
from forecourt.llm.words import hash_words, mix, split_words, window_hashes
from forecourt.runtime.session import get_shuffle_partitions

# Use larger batches than usual to produce fewer, larger shuffle payloads.
_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 6 << 20
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_PAYLOAD_SCHEMA = "bucket int, is_settled boolean, content binary"
_POSITION_DTYPE = np.dtype([("key", "<i8"), ("start", "<i4")])
_WINDOW_DTYPE = np.dtype([*_POSITION_DTYPE.descr, ("fingerprint", "<u4")])
_EXACT_WINDOW_DTYPE = np.dtype([*_WINDOW_DTYPE.descr, ("confirmation", "<u8")])
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class _Level(NamedTuple):
    length: int
    next_length: int
    buckets: int

    @property
    def record(self) -> np.dtype:
        return _EXACT_WINDOW_DTYPE if self.length == self.next_length else _WINDOW_DTYPE


def window_lengths(window_words: int, min_length: int) -> list[int]:
    """Return ascending window lengths, obtained by halving ``window_words`` (rounding up) down to ``min_length``."""
    lengths = [window_words]
    while lengths[0] > 1 and (half := (lengths[0] + 1) // 2) >= min_length:
        lengths.insert(0, half)
    return lengths


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = 35, min_window_words: int = 8
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that occurs more than once in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` spans, as zero-based,
    end-exclusive word offsets. Words are split on ASCII whitespace and compared exactly. All occurrences are
    removed, even within one document, so duplicate texts and rows at least one window long lose all their words.
    Repeats are detected in the original input only. The remaining text keeps its spacing; null text has no words
    and stays null. ``min_window_words`` is a lower bound on the first level's length and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    configure_workers(docs.sparkSession, _BATCH_BYTES)
    keyed_docs = pack_with_key(docs).select("key", "doc.doc_id", "doc.text")
    annotated = join_annotations(
        keyed_docs,
        _find_repeated_spans(
            keyed_docs, window_lengths(window_words, min_window_words)
        ),
        "left",
    )
    schema = f"{keyed_docs.select('doc_id').schema.toDDL()}, text string, n_words long, n_removed long, removed {_SPANS_SCHEMA}"
    return annotated.mapInArrow(partial(map, _remove_spans_from_batch), schema)


def _find_repeated_spans(keyed_docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return each ``key`` with the spans (``stretches``) in which every window of the final length is repeated."""
    full_span = array(struct(lit(0).alias("start"), lit(2**31 - 1).alias("end")))
    candidates = keyed_docs.select("key", "text", full_span.alias("stretches"))
    for length, next_length in zip(lengths, [*lengths[1:], lengths[-1]]):
        text_bytes = candidates.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_buckets = max(
            text_bytes // _TEXT_BYTES_PER_BUCKET,
            get_shuffle_partitions(keyed_docs.sparkSession),
        )
        repeated_spans = checkpoint_and_clean_shuffle(
            _run_level(candidates, _Level(length, next_length, num_buckets))
        )
        if length == next_length or repeated_spans.isEmpty():
            break
        candidates = checkpoint_and_clean_shuffle(
            join_annotations(candidates.drop("stretches"), repeated_spans)
        )
    return repeated_spans


def _run_level(candidates: DataFrame, level: _Level) -> DataFrame:
    """Shuffle windows by fingerprint to find repeats, then shuffle the repeats by document to build spans."""
    fingerprints = candidates.mapInArrow(
        partial(_emit_window_fingerprints, level), _PAYLOAD_SCHEMA
    )
    repeated = fingerprints.groupBy("bucket").applyInArrow(
        lambda payloads: _find_repeated_windows(level, payloads), _PAYLOAD_SCHEMA
    )
    schema = f"key long, stretches {_SPANS_SCHEMA}"
    return repeated.groupBy("bucket").applyInArrow(
        lambda payloads: _merge_windows_into_spans(level, payloads), schema
    )


def _emit_window_fingerprints(
    level: _Level, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, spans = hash_words(batch["text"]), batch["stretches"].flatten()
        doc_indices = pc.list_parent_indices(batch["stretches"]).to_numpy()
        starts = spans.field("start").to_numpy()
        ends = np.minimum(
            spans.field("end").to_numpy(), np.diff(words.offsets)[doc_indices]
        )
        counts = np.maximum(ends - starts - level.length + 1, 0)
        window_offsets = ranges(words.offsets[doc_indices] + starts, counts)

        windows = np.empty(len(window_offsets), level.record)
        windows["key"], windows["start"] = np.repeat(
            batch["key"].to_numpy()[doc_indices], counts
        ), ranges(starts, counts)
        hashes = [
            window_hashes(words.hashes, level.length, seed)[window_offsets]
            for seed in range(len(level.record) - 2)
        ]
        for name, values in zip(level.record.names[2:], hashes):
            windows[name] = values

        order = np.argsort(hashes[0])
        is_first = is_group_start(*[values[order] for values in hashes])
        is_settled = np.empty(len(order), bool)
        is_settled[order] = ~(is_first | np.roll(is_first, 1))
        yield _pack(
            windows[~is_settled],
            (hashes[0][~is_settled] >> 32) % level.buckets,
            is_settled=False,
        )
        yield _pack_positions(windows[is_settled], level)


def _find_repeated_windows(level: _Level, payloads: pa.Table) -> pa.Table:
    windows = _unpack(payloads.filter(pc.invert(payloads["is_settled"])), level.record)
    hashes = [np.ascontiguousarray(windows[name]) for name in level.record.names[2:]]
    order = np.lexsort(hashes) if len(hashes) > 1 else np.argsort(hashes[0])
    is_first = is_group_start(*[values[order] for values in hashes])
    repeat_indices = np.sort(order[~(is_first & np.roll(is_first, -1))])
    known_repeats = _unpack(payloads.filter(payloads["is_settled"]), _POSITION_DTYPE)
    return pa.Table.from_batches(
        [
            _pack_positions(repeats, level)
            for repeats in (windows[repeat_indices], known_repeats)
        ]
    )


def _merge_windows_into_spans(level: _Level, payloads: pa.Table) -> pa.Table:
    """Merge consecutive repeated windows into word spans, dropping spans shorter than the next level's window."""
    records = _unpack(payloads, _POSITION_DTYPE)
    keys, doc_indices = np.unique(records["key"], return_inverse=True)
    positions = np.sort(doc_indices << 32 | records["start"])
    run_offsets = group_offsets(positions - np.arange(len(positions)))
    run_starts = positions[run_offsets[:-1]]
    lengths = np.diff(run_offsets) + level.length - 1
    run_starts = run_starts[lengths >= level.next_length]
    lengths = lengths[lengths >= level.next_length]
    doc_indices = run_starts >> 32
    starts = run_starts.astype(np.int32)
    doc_offsets = group_offsets(doc_indices)
    spans = pa.StructArray.from_arrays(
        [starts, (starts + lengths).astype(np.int32)], ["start", "end"]
    )
    spans_by_doc = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), spans)
    return pa.table(
        {"key": keys[doc_indices[doc_offsets[:-1]]], "stretches": spans_by_doc}
    )


def _pack_positions(windows: np.ndarray, level: _Level) -> pa.RecordBatch:
    """Serialise the start positions of repeated windows into payloads bucketed by document key."""
    positions = windows[list(_POSITION_DTYPE.names)].astype(_POSITION_DTYPE)
    return _pack(
        positions,
        mix(positions["key"].astype(np.uint64)) % level.buckets,
        is_settled=True,
    )


def _pack(records: np.ndarray, buckets: np.ndarray, is_settled: bool) -> pa.RecordBatch:
    """Serialise records into one payload per bucket.

    Keys are delta-encoded and records are split into byte planes to improve shuffle compression.
    """
    order = np.sort(buckets << 32 | np.arange(len(records), dtype=np.uint64)).astype(
        np.uint32
    )
    records = records.take(order)
    buckets = buckets[order]
    offsets = group_offsets(buckets)
    deltas = np.diff(records["key"], prepend=0)
    deltas[offsets[:-1]] = records["key"][offsets[:-1]]
    records["key"] = deltas
    byte_planes = np.ascontiguousarray(
        records.view(np.uint8).reshape(-1, records.itemsize).T
    )
    payloads = pa.array(
        [
            byte_planes[:, start:end].tobytes()
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )
    columns = [
        buckets[offsets[:-1]].astype(np.int32),
        np.full(len(payloads), is_settled),
        payloads,
    ]
    return pa.record_batch(columns, ["bucket", "is_settled", "content"])


def _unpack(payloads: pa.Table, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads["content"].to_pylist()
    ]
    if not byte_planes:
        return np.empty(0, dtype)
    records = (
        np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T).view(dtype).ravel()
    )
    counts = np.array([chunk.shape[1] for chunk in byte_planes])
    prefix_sums = lengths_to_offsets(records["key"])
    records["key"] = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(counts)[:-1]], counts
    )
    return records


def _remove_spans_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    removed_spans = [
        _merge_spans(spans or []) for spans in batch["stretches"].to_pylist()
    ]
    texts = batch["text"].cast(pa.binary()).to_pylist()
    cleaned_texts = pa.array(
        [
            _cut(text, doc_spans) if doc_spans else text
            for text, doc_spans in zip(texts, removed_spans)
        ],
        pa.binary(),
    )
    columns = {
        "doc_id": batch["doc_id"],
        "text": cleaned_texts.view(pa.string()),
        "n_words": np.diff(split_words(batch["text"])[1]),
        "n_removed": pa.array(
            [
                sum(end - start for start, end in doc_spans)
                for doc_spans in removed_spans
            ],
            pa.int64(),
        ),
        "removed": pa.array(removed_spans, _SPANS_ARROW_TYPE),
    }
    return pa.record_batch(columns)


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        start = (
            merged.pop()[0]
            if merged and span["start"] <= merged[-1][1]
            else span["start"]
        )
        merged.append((start, span["end"]))
    return merged


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word ``spans`` from ``text``, including each word's trailing whitespace."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
