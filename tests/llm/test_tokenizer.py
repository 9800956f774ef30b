"""Tests that encoding and decoding exactly match the sentencepiece library."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forecourt.llm.pieces import Vocabulary
from forecourt.llm.queries import piece_round_trip
from forecourt.llm.tokenizer import DEFAULT_MODEL, PieceTokenizer
from tests.llm.corpora import (
    BLANK_TEXTS,
    digest,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import row_counts, create_df, get_physical_plan

TEXT_FRAGMENTS = [
    " ",
    "   ",
    "\u2581",
    "a",
    "in",
    "the",
    "=",
    "\r\n",
    "\0",
    "é",
    "梦",
    "😀",
    "<s>",
    "<0x41>",
    "\ufffd",
]
thorough_settings = settings(deadline=None, database=None, max_examples=300)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes())


@thorough_settings
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(vocabulary, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == vocabulary.library.encode(
        texts
    )


def test_encode_matches_sentencepiece_for_merge_ties_and_all_pieces(vocabulary):
    texts = [f"a{char * count}b" for char in " =a-" for count in range(70)]
    texts += [
        vocabulary.library.id_to_piece(token_id) * 2
        for token_id in range(vocabulary.library.get_piece_size())
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == vocabulary.library.encode(
        texts
    )


def test_encode_matches_sentencepiece_and_merges_only_long_words_individually(
    vocabulary, monkeypatch
):
    original_merge, merge_calls = vocabulary.merge, []
    monkeypatch.setattr(
        vocabulary,
        "merge",
        lambda word: merge_calls.append(word) or original_merge(word),
    )
    texts = [
        (fragment * 90)[:length]
        for fragment in ("internationalisation", "été", "=")
        for length in range(90)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == vocabulary.library.encode(
        texts
    )
    assert min(map(len, merge_calls)) == 64


@thorough_settings
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 270)
        | st.sampled_from([1, 2, 229, 153, 132]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(vocabulary, ids):
    assert vocabulary.decode(np.array(ids)) == vocabulary.library.decode(ids)


@pytest.mark.parametrize("number", [-1, 32_000])
def test_decode_rejects_out_of_vocabulary_id(vocabulary, number):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        vocabulary.decode(np.array([number]))


def test_round_trip_handles_edge_case_rows(spark, vocabulary):
    texts = [*BLANK_TEXTS, "twice", "twice", generate_text(1, 100_000), "ab" * 100_000]
    tokenizer = PieceTokenizer(spark, check_every=1)
    encoded_df = tokenizer.tokenize(documents(spark, [(None, text) for text in texts]))
    rows = encoded_df.withColumn("decoded", tokenizer.decode(col("ids"))).collect()
    assert Counter(row.decoded for row in rows) == Counter(text or "" for text in texts)
    assert all(
        row.ids == vocabulary.library.encode(row.text or "", add_eos=True)
        for row in rows
    )
    assert all((row.n_tokens, row.key) == (len(row.ids), "theirs") for row in rows)
    assert tokenizer.tokenize(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("direction, column", [("encode", "text"), ("decode", "ids")])
def test_single_mismatch_in_batch_fails_job(spark, monkeypatch, direction, column):
    # Inject a fault: the text "a" is encoded and decoded as "b".
    class FaultyVocabulary(Vocabulary):
        def encode(self, texts):
            return super().encode(
                pa.array(["b" if text == "a" else text for text in texts.to_pylist()])
            )

        def decode(self, ids):
            return super().decode(ids).replace("a", "b")

    monkeypatch.setattr("forecourt.llm.tokenizer._vocabulary", FaultyVocabulary)
    df = spark.range(3, numPartitions=1)
    df = df.selectExpr(
        "if(id = 1, 'a', '') AS text", "array(if(id = 1, 264, 2)) AS ids"
    )
    with pytest.raises(Exception, match="gives another result"):
        df.select(getattr(PieceTokenizer(spark), direction)(col(column))).collect()


def test_round_trip_encodes_each_text_once(spark):
    tokenizer = PieceTokenizer(spark)
    encoded_df = tokenizer.tokenize(documents(spark, [(1, "a")]))
    assert (
        get_physical_plan(
            encoded_df.withColumn("decoded", tokenizer.decode(col("ids")))
        ).count("encode_pieces(")
        == 1
    )


def test_adds_bos_and_eos_tokens_when_requested(spark):
    tokenizer = PieceTokenizer(spark)
    texts_df = create_df(spark, [(None,), ("",), ("a",)], "text string").coalesce(1)
    with_bos_eos, without_bos_eos = (
        tokenizer.encode(col("text"), enabled, enabled) for enabled in (True, False)
    )
    actual = texts_df.select(
        with_bos_eos, without_bos_eos, tokenizer.decode(lit(None).cast("array<int>"))
    ).collect()
    assert actual == [([1, 2], [], ""), ([1, 2], [], ""), ([1, 264, 2], [264], "")]


def test_sample_corpus_digests_match_sentencepiece(spark, corpus, vocabulary):
    def summarize_round_trip(text: str) -> tuple:
        ids = vocabulary.library.encode(text, add_eos=True)
        return (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(vocabulary.library.decode(ids)),
        )

    expected = Counter(
        (row["doc_id"], *summarize_round_trip(row["text"]))
        for row in read_sample_rows(corpus, "documents")
    )
    assert row_counts(piece_round_trip(spark, corpus)) == expected
