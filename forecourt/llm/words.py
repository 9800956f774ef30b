"""Vectorised 64-bit hashing of words and word windows over Arrow batches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a flat word array and per-text offsets. Null texts have no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash the words returned by :func:`split_words`. Each distinct word is hashed once per batch."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return HashedWords(hashes[encoded.indices.to_numpy()], offsets)


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every complete sliding window ``hashes[i:i + length]``.

    Windows are built from two halves, which may overlap, so this takes log2(length) passes.
    """
    windows = mix(hashes + np.uint64(seed))
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        windows = mix(windows[:-step] * _GOLDEN + windows[step:])
        current_length += step
    return windows


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)
