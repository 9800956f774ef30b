"""MinHash signatures and BayesLSH pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import lengths_to_offsets, ranges, is_group_start
from forecourt.llm.words import HashedWords, hash_words, mix, window_hashes

SIGNATURE_DTYPE = np.dtype("<u2")
"""Signatures store 16 bits per MinHash value. A collision can only prevent a pair from being pruned."""

_VALUES_PER_ROUND = 32
_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class MinHashSimilarity:
    """MinHash LSH settings and operations for near-duplicate detection.

    Two texts are near-duplicates if their sets of shingles (``shingle_words`` consecutive lowercased words) have
    a Jaccard similarity of at least ``threshold``. ``tolerance`` is both the probability that a pair exactly at
    the threshold matches in no band of ``band_values`` MinHash values, and the posterior probability below which
    a pair is pruned. Longer bands produce fewer false positives but need a longer signature.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    band_values: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.band_values) > 0
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def bands(self) -> int:
        """The number of bands needed to keep the false negative rate within ``tolerance``."""
        band_miss_prob = 1 - self.threshold**self.band_values
        return (
            math.ceil(math.log(self.tolerance) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    def shingles(self, texts: pa.Array) -> HashedWords:
        """Hash each text's shingles, keeping duplicates. A non-empty text shorter than a shingle yields one shingle."""
        words = hash_words(pc.utf8_lower(texts))
        pad_width = self.shingle_words - 1
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - pad_width, word_counts > 0)
        padded_hashes = np.insert(
            words.hashes, np.repeat(words.offsets[1:], pad_width), 0
        )
        starts = ranges(
            words.offsets[:-1] + pad_width * np.arange(len(texts)), shingle_counts
        )
        return HashedWords(
            window_hashes(padded_hashes, self.shingle_words)[starts],
            lengths_to_offsets(shingle_counts),
        )

    def signatures(self, shingles: HashedWords) -> np.ndarray:
        """Compute one row of MinHash values per text. Texts without shingles get all zeros."""
        # Multiplying by an odd number permutes the odd 32-bit integers.
        multipliers = (
            mix(
                np.arange(1, self.bands * self.band_values + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        values = shingles.hashes.astype(np.uint32) | 1
        non_empty_rows = np.flatnonzero(np.diff(shingles.offsets))
        signatures = np.zeros(
            (len(shingles.offsets) - 1, len(multipliers)), SIGNATURE_DTYPE
        )
        for column, multiplier in enumerate(multipliers):
            signatures[non_empty_rows, column] = (
                np.minimum.reduceat(
                    values * multiplier, shingles.offsets[non_empty_rows]
                )
                >> 1
            )
        return signatures

    def band_codes(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a single integer."""
        weights = mix(np.arange(1, self.band_values + 1, dtype=np.uint64))
        return signatures.reshape(-1, self.bands, self.band_values) @ weights

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` of row indices that may still meet the threshold.

        Signatures are compared in chunks, and a pair is pruned as soon as it has too few matches.
        """
        match_counts = np.zeros(pairs.shape[1], int)
        for start in range(0, signatures.shape[1], _VALUES_PER_ROUND):
            chunk = signatures[:, start : start + _VALUES_PER_ROUND]
            match_counts += np.count_nonzero(chunk[pairs[0]] == chunk[pairs[1]], axis=1)
            is_candidate = match_counts >= fewest_matches(
                start + chunk.shape[1], self.threshold, self.tolerance
            )
            pairs = pairs[:, is_candidate]
            match_counts = match_counts[is_candidate]
        return pairs


@cache
def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of ``compared`` values for which P(similarity >= threshold) >= ``tolerance``.

    Under a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its mass above t equals
    the binomial CDF at m for n + 1 trials with success probability t.
    """
    if threshold == 1:
        return compared
    trials, posterior = compared + 1, 0.0
    for matches in range(compared):
        log_comb = math.log(math.comb(trials, matches))
        posterior += math.exp(
            log_comb
            + matches * math.log(threshold)
            + (trials - matches) * math.log1p(-threshold)
        )
        if posterior >= tolerance:
            return matches
    return compared


def exact_jaccard(shingles: HashedWords, pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair in ``pairs``. The number of texts must be bounded.

    All intersection sizes come from multiplying the text-shingle incidence matrix by its transpose, restricted to
    shingles that occur in at least two texts.
    """
    num_texts = len(shingles.offsets) - 1
    order = np.argsort(shingles.hashes, kind="stable")
    hashes = shingles.hashes[order]
    text_indices = np.repeat(np.arange(num_texts), np.diff(shingles.offsets))[order]
    is_distinct = is_group_start(hashes, text_indices)
    hashes = hashes[is_distinct]
    text_indices = text_indices[is_distinct]
    set_sizes = np.bincount(text_indices, minlength=num_texts)

    is_first = is_group_start(hashes)
    is_shared = ~(is_first & np.roll(is_first, -1))
    text_indices = text_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((num_texts, num_texts))
    chunk_width = max(_MATRIX_CELLS // num_texts, 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((num_texts, columns[chunk][-1] - start + 1), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    intersection_sizes = overlaps[pairs[0], pairs[1]]
    return intersection_sizes / (set_sizes[pairs].sum(axis=0) - intersection_sizes)
