"""Test the array helpers against pure Python reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.batches import (
    BATCH_BYTES,
    slice_by_weight,
    configure_workers,
    ranges,
    utf8_bytes,
    rebatch_by_group,
)
from forecourt.llm.words import split_words, window_hashes

TEXTS = st.lists(st.none() | st.text("aé😀\0 \t\n\v\f\r\x1c\x85\xa0"), max_size=6)
fast_settings = settings(deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_split_words_splits_only_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


@fast_settings
@given(TEXTS)
def test_utf8_bytes_respects_slice_offset(texts):
    data, offsets = utf8_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        data[start:end].tobytes().decode() for start, end in zip(offsets, offsets[1:])
    ] == [t or "" for t in texts]


@fast_settings
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 36))
def test_window_hashes_match_iff_windows_are_equal(values, length):
    hashes = window_hashes(np.array(values, np.uint64), length).tolist()
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_ranges_and_weighted_slices_cover_each_index_once():
    assert ranges(np.array([5, 9, 0]), np.array([2, 0, 3])).tolist() == [5, 6, 0, 1, 2]
    assert list(slice_by_weight(np.array([1, 1, 9, 0, 1]), 3)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_no_group_is_split_between_batches():
    batches = [
        pa.record_batch({"group": pa.array(groups, pa.int64())})
        for groups in ([1, 2], [], [2], [2, 3, 4])
    ]
    assert [
        batch["group"].to_pylist() for batch in rebatch_by_group(batches, ["group"])
    ] == [[1], [2, 2, 2, 3], [4]]


def test_configure_workers_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    configure_workers(spark)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000)"
    )
    assert (
        max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 1.1 * BATCH_BYTES
    )
