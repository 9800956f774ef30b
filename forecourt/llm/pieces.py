"""SentencePiece byte-pair encoding (BPE) for Arrow arrays (Kudo and Richardson, 2018).

Encoding starts from individual characters. A priority queue holds every adjacent pair that forms a vocabulary
piece. The highest-scoring pair is merged, leftmost first on ties, and the new adjacent pairs are enqueued.
Out-of-vocabulary characters fall back to byte tokens.

A merge cannot cross a boundary between two bytes that are never adjacent in any piece. Texts are split at all
such boundaries, which mostly yields words, and each distinct word is encoded once. Short words are merged in
vectorised batches, with one queue per array row; long words use a heap.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from forecourt.llm.batches import lengths_to_offsets, ranges, utf8_bytes

_SPACE_MARK = "\u2581"
# Short words are padded to the first of these widths that exceeds their length.
_WIDTHS = (8, 12, 16, 32, 64)
_NO_PAIR = np.iinfo(np.int32).max
_SURROGATE_ESCAPE_PATTERN = re.compile("[\udc80-\udcff]")
# Contains leading, trailing and repeated spaces, a tab and a ligature, so any normalisation would change it.
_NORMALISATION_PROBE = " A  \ufb01\t "


class Vocabulary:
    """The vocabulary of a serialised model, which must use byte fallback, a leading space and no normalisation."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        self._surfaces = np.full(processor.get_piece_size(), b"", object)
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                value = int(piece.strip("<>"), 16)
                self._byte_ids[value], self._surfaces[piece_id] = piece_id, bytes(
                    [value]
                )
            elif processor.is_unknown(piece_id):
                self._surfaces[piece_id] = processor.decode([piece_id]).encode()
            elif not processor.is_control(piece_id):
                self._ids[piece], self._surfaces[piece_id] = piece_id, piece.encode()
        if len(self._byte_ids) < 256 or processor.normalize(
            _NORMALISATION_PROBE
        ) != f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "The model must have byte fallback, add a leading space and leave text unnormalised."
            )

        self._ranks = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._is_control = self._surfaces == b""
        self._starts_word = {
            piece_id for piece, piece_id in self._ids.items() if piece.startswith(" ")
        }
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, 0x80:0xC0] = True
        for left_byte, right_byte in {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }:
            self._inseparable[left_byte, right_byte] = True
        self._fallback = np.array(
            [self._byte_ids[value] for value in range(256)], np.int32
        )
        self._agendas = _BatchBpeMerger(self._ids, self._ranks)

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges to ``text`` until none remain, and return the resulting symbols."""
        get_rank, length = self._ranks.get, len(text)
        # The symbol starting at position ``i`` ends at ``ends[i]``, which is 0 once merged into its left neighbour.
        ends = [*range(1, length + 1), 0]
        prev_start = list(range(-1, length))
        heap = [
            (rank, i, i + 2)
            for i in range(length - 1)
            if (rank := get_rank(text[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_start[stop] = stop, 0, start
            if start and (rank := get_rank(text[prev_start[start] : stop])) is not None:
                heappush(heap, (rank, prev_start[start], stop))
            if (
                stop < length
                and (rank := get_rank(text[start : ends[stop]])) is not None
            ):
                heappush(heap, (rank, start, ends[stop]))
        return [text[start:stop] for start, stop in enumerate(ends) if stop]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null and empty texts produce empty lists."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        data, offsets = utf8_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, offsets)), encoded.values
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("An id is null or outside the vocabulary.")
        is_control = self._is_control[ids]
        runs = [
            b"".join(run.tolist())
            for run in np.split(self._surfaces[ids], np.flatnonzero(is_control))
        ]
        text = "".join(map(_decode_utf8, runs))
        return (
            text[1:] if text and ids[is_control.argmin()] in self._starts_word else text
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_char_start)
        symbols = self._merged_symbols(data.tobytes().decode(), char_offsets[offsets])[
            char_offsets[1:] - 1
        ]
        needs_fallback = symbols >= self._agendas.unknown
        emits_token = needs_fallback | (
            is_char_start & (symbols != self._agendas.blank)
        )
        ids = np.where(needs_fallback, self._fallback[data], symbols)[emits_token]
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(emits_token)[offsets], pa.int32()), ids
        )

    def _merged_symbols(self, words: str, offsets: np.ndarray) -> np.ndarray:
        """Return the merged symbol id starting at each character of the concatenated ``words``, or ``blank``."""
        merger = self._agendas
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        symbols = merger.symbols_of(words)
        length_buckets = np.searchsorted(_WIDTHS, lengths, side="right")
        for bucket, width in enumerate(_WIDTHS):
            word_indices = np.flatnonzero(length_buckets == bucket)
            positions = ranges(starts[word_indices], lengths[word_indices])
            is_filled = np.arange(width) < lengths[word_indices, None]
            padded = np.full(is_filled.shape, merger.blank, np.int32)
            padded[is_filled] = symbols[positions]
            symbols[positions] = merger.merge(padded)[is_filled]
        for word_index in np.flatnonzero(length_buckets == len(_WIDTHS)):
            start, stop = offsets[word_index : word_index + 2]
            merged = self.merge(words[start:stop])
            positions = start + lengths_to_offsets(list(map(len, merged)))[:-1]
            symbols[start:stop] = merger.blank
            symbols[positions] = [
                self._ids.get(symbol, merger.unknown) for symbol in merged
            ]
        return symbols


class _BatchBpeMerger:
    """Apply vectorised BPE merges to a batch of words represented as symbol ids.

    Pieces use their vocabulary id, and ``blank`` marks positions where no symbol starts. Ids from ``unknown`` up
    represent out-of-vocabulary characters; those that occur inside a piece each get a distinct id.
    """

    def __init__(self, ids: dict[str, int], ranks: dict[str, float]):
        self.blank = max(ids.values()) + 1
        self.unknown = self.blank + 1
        characters = set("".join(ids))
        symbol_ids = ids | {
            char: char_id
            for char_id, char in enumerate(
                sorted(characters - ids.keys()), self.unknown + 1
            )
        }
        self._by_code_point = np.full(ord(max(characters)) + 2, self.unknown, np.int32)
        self._by_code_point[list(map(ord, characters))] = [
            symbol_ids[char] for char in characters
        ]
        pairs = {
            symbol_ids[piece[:i]] << 32 | symbol_ids[piece[i:]]: piece_id
            for piece, piece_id in ids.items()
            for i in range(1, len(piece))
            if piece[:i] in symbol_ids and piece[i:] in symbol_ids
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pieces = np.array([*pairs.values(), self.blank], np.int32)
        self._ranks = np.full(self.blank + 1, _NO_PAIR, np.int32)
        self._ranks[[ids[piece] for piece in ranks]] = np.unique(
            list(ranks.values()), return_inverse=True
        )[1]

    def symbols_of(self, text: str) -> np.ndarray:
        """Return the symbol id of each character."""
        return self._by_code_point.take(
            np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
        )

    def merge(self, words: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of symbol ids until none remain. Every row must end with ``blank``."""
        symbols = words.flatten()
        positions = np.arange(words.size)
        next_start = positions + 1
        prev_start = positions - 1
        pieces = self._spelt_by(symbols, np.roll(symbols, -1))
        pair_ranks = self._ranks[pieces]
        active_rows = np.arange(len(words))
        while len(active_rows):
            start = active_rows * words.shape[1] + pair_ranks.reshape(words.shape).take(
                active_rows, axis=0
            ).argmin(axis=1)
            has_pair = pair_ranks[start] != _NO_PAIR
            active_rows = active_rows[has_pair]
            start = start[has_pair]
            middle = next_start[start]
            stop = next_start[middle]
            symbols[start], symbols[middle], pair_ranks[middle] = (
                pieces[start],
                self.blank,
                _NO_PAIR,
            )
            next_start[start], prev_start[stop] = stop, start
            for left, right in ((prev_start[start], start), (start, stop)):
                merged_ids = self._spelt_by(symbols[left], symbols[right])
                pieces[left], pair_ranks[left] = merged_ids, self._ranks[merged_ids]
        return symbols.reshape(words.shape)

    def _spelt_by(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece formed by each symbol pair, or ``blank`` if there is none."""
        return self._pieces[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
