"""Language identification with a byte-level bidirectional recurrent network (based on Kocmi and Bojar, 2017).

Texts are split into windows, so one matrix multiplication can process hundreds of them and memory stays bounded
for any text length. The network classifies every byte of every window, and a document's probabilities are the
mean over all its bytes. Training reads a bounded sample. Inference is map-only and needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    from_json,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from forecourt.llm import gru
from forecourt.llm.batches import configure_workers, ranges, utf8_bytes
from forecourt.llm.frames import spread

UNDETERMINED = "und"
WINDOW_BYTES = 64

_EXCERPT_BYTES = 16 * WINDOW_BYTES
_WINDOWS_PER_BATCH = 512
_SAMPLING_HASH_RANGE = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each class label. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: gru.GruNetwork | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. Empty texts get all zeros."""
        windows, text_indices = _split_byte_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            np.add.at(
                totals,
                text_indices[batch],
                self.network.label(windows[batch]).sum(axis=0, dtype=float).T,
            )
        return totals / np.maximum(
            totals.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 8000,
    hidden_size: int = 12,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict a document's ``lang`` from its ``text``.

    Collects at most ``max_documents`` rows, stratified equally by language, and takes a 1 KB excerpt from a random
    offset in each. Rows with a null ``lang`` or no letters are ignored. ``hidden_size`` is the hidden state size
    per direction; increase it and the number of training ``steps`` as the number of languages grows.
    """
    sample = _sample_training_data(
        labelled_docs.filter(col("lang").isNotNull()), max_documents, seed
    )
    languages = tuple(sorted({lang for lang, _ in sample}))
    if not languages:
        return LanguageModel((), None)
    windows, text_indices = _split_byte_windows(
        pa.array([excerpt for _, excerpt in sample])
    )
    labels = np.array([languages.index(lang) for lang, _ in sample])
    return LanguageModel(
        languages, gru.train(windows, labels[text_indices], hidden_size, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows are labelled separately.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    configure_workers(docs.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        scores = probabilities.max(axis=1)
        labels = np.where(
            scores > 0,
            np.array(model.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a downstream filter.
    predictions = spread(docs).withColumn(
        "lang_pred",
        predict_language.asNondeterministic()(when(_has_letter(), col("text"))),
    )
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the documents classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. The default ``min_score`` keeps texts that mix two
    languages. Texts classified as ``und`` are always dropped.
    """
    predictions = identify_languages(
        docs.select("text", struct("*").alias("doc")), model
    )
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_target_language
        & (col("lang_pred") != UNDETERMINED)
        & (col("score") >= min_score)
    ).select("doc.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_training_data(
    labelled_docs: DataFrame, max_documents: int, seed: int
) -> list[tuple[str, bytes]]:
    """Sample distinct (language, excerpt) pairs. Sampling is hash-based, so it does not depend on partitioning."""
    counts = dict(labelled_docs.groupBy("lang").count().take(max_documents + 1))
    if len(counts) > max_documents:
        raise ValueError(
            f"There are more languages than the {max_documents} documents that may be sampled."
        )
    fractions = {
        lang: max_documents / len(counts) / count for lang, count in counts.items()
    }
    fraction = from_json(lit(json.dumps(fractions)), "map<string, double>")[col("lang")]
    sample_hash = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_SAMPLING_HASH_RANGE))
    start = pmod(
        xxhash64("text"), greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1))
    )
    excerpt = substring(
        col("text").cast("binary"), (start + 1).cast("int"), _EXCERPT_BYTES
    )
    sampled_docs = labelled_docs.filter(
        (sample_hash < fraction * _SAMPLING_HASH_RANGE) & _has_letter()
    )
    excerpts = sampled_docs.select(
        (sample_hash / fraction).alias("turn"), "lang", excerpt.alias("excerpt")
    ).orderBy("turn", "lang")
    return sorted(
        {(row.lang, bytes(row.excerpt)) for row in excerpts.take(max_documents)}
    )


def _split_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split ``texts`` into padded windows of ``WINDOW_BYTES`` and return them with each window's text index."""
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    remaining_bytes = (
        lengths[text_indices]
        - ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), gru.PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows, text_indices
