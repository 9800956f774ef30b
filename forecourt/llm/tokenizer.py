"""SentencePiece encoding and decoding as column expressions, run on Arrow batches without any shuffle."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from forecourt.llm.batches import configure_workers
from forecourt.llm.frames import spread
from forecourt.llm.pieces import Vocabulary
from forecourt.runtime import files

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceTokenizer:
    """A tokenizer loaded from a model file, by default ``DEFAULT_MODEL`` in the local directory ``$TOKENIZER_DIR``.

    The file is read once and broadcast, so executors need no access to it. Every result is validated against the
    sentencepiece library, and the job fails on a mismatch. Setting ``check_every`` above 1 saves time by validating
    only the first text of each Arrow batch and every ``check_every``-th text after it.
    """

    def __init__(
        self, spark: SparkSession, model_path: str | None = None, check_every: int = 1
    ):
        model_path = (
            model_path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
        )
        model = files.read_bytes(spark, model_path)
        processor = _vocabulary(model).library
        self.start_id = processor.bos_id()
        self.end_id = processor.eos_id()
        configure_workers(spark)
        self._model = spark.sparkContext.broadcast(model)
        self._check_every = check_every

    def encode(
        self, text: Column, add_start: bool = False, add_end: bool = True
    ) -> Column:
        """Encode the full ``text`` as token ids, with optional BOS and EOS tokens. Null text is treated as empty."""
        return self._encoder(add_start, add_end)(text)

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to the original text, with any U+2581 replaced by a space. Null decodes to an empty string."""
        model = self._model
        check_every = self._check_every

        @arrow_udf("string")
        def decode_pieces(sequences: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(model.value)
            rows = sequences.fill_null([]).to_numpy(zero_copy_only=False)
            decoded = pa.array(map(vocabulary.decode, rows), pa.string())
            _validate_against_reference(
                decoded[::check_every],
                [vocabulary.library.decode(row) for row in rows[::check_every]],
            )
            return decoded

        return decode_pieces(ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add the EOS-terminated token ``ids`` of each row's ``text``, and ``n_tokens``. Duplicate rows are preserved."""
        # Mark the UDF nondeterministic, or Spark inlines it into each Python UDF that reads ``ids`` and re-encodes.
        encode_udf = self._encoder(add_start=False, add_end=True).asNondeterministic()
        encoded = spread(docs).withColumn("ids", encode_udf("text"))
        return encoded.withColumn("n_tokens", size("ids").cast("long"))

    def _encoder(self, add_start: bool, add_end: bool) -> Callable[..., Column]:
        model = self._model
        check_every = self._check_every
        prefix_ids = [self.start_id] * add_start
        suffix_ids = [self.end_id] * add_end

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(model.value)
            encoded = vocabulary.encode(texts)
            sampled_texts = texts[::check_every].fill_null("").to_pylist()
            expected = vocabulary.library.encode(
                sampled_texts, num_threads=1, return_type="numpy"
            )
            _validate_against_reference(encoded[::check_every], expected)
            return _add_special_tokens(encoded, prefix_ids, suffix_ids)

        return encode_pieces


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    """Load the vocabulary, cached per worker process for reuse across tasks."""
    return Vocabulary(model)


def _add_special_tokens(
    sequences: pa.ListArray, prefix_ids: list[int], suffix_ids: list[int]
) -> pa.ListArray:
    offsets = sequences.offsets.to_numpy()
    special_ids = np.array(prefix_ids + suffix_ids, np.int32)
    insert_positions = np.stack([offsets[:-1], offsets[1:]], axis=1).repeat(
        [len(prefix_ids), len(suffix_ids)], axis=1
    )
    ids = np.insert(
        sequences.values.to_numpy(),
        insert_positions.ravel(),
        np.tile(special_ids, len(sequences)),
    )
    return pa.ListArray.from_arrays(
        offsets + len(special_ids) * np.arange(len(offsets), dtype=np.int32), ids
    )


def _validate_against_reference(actual: pa.Array, expected: list) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        raise ValueError(
            "The sentencepiece library gives another result. Is this a plain BPE model?"
        )
