"""Tests that each pipeline stage is applied and clean documents are preserved. The test credential is fake."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from forecourt.llm.frames import checkpoint_and_clean_shuffle
from forecourt.llm.tokenizer import PieceTokenizer
from tests.llm.corpora import (
    BLANK_TEXTS,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import row_counts, create_df, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(100, 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_or_modifies_only_targeted_rows(spark, folder):
    clean_texts = {
        None: generate_text(1, 60),
        2: generate_text(2, 90),
        3: generate_text(3, 50_000),
    }
    texts = [
        *clean_texts.items(),
        (2, clean_texts[2]),
        (4, replace_words(clean_texts[2], 7)),
        (5, f"{generate_text(5, 70)} {BENCHMARK_ITEM}"),
    ]
    texts += [
        (6, f"{generate_text(6, 70)} password=made-up"),
        *[(7, text) for text in [*BLANK_TEXTS, "404"]],
    ]
    rows = [
        (doc_id, text, None if doc_id == 6 else "xx", None, None)
        for doc_id, text in texts
    ]
    docs_df = input_df = with_clashing_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = checkpoint_and_clean_shuffle(stage(spark, docs_df, folder))
        ids_by_stage.append(values(docs_df, "doc_id"))
    assert ids_by_stage == [
        [None, 2, 2, 3, 4, 5, 6],
        [None, 2, 3, 5, 6],
        *[[None, 2, 3, 6]] * 3,
    ]

    decoded_df = docs_df.select(
        "doc_id", PieceTokenizer(spark).decode(col("ids")), "n_chars", "key"
    )
    expected = clean_texts | {6: f"{generate_text(6, 70)} [REDACTED]"}
    assert row_counts(decoded_df) == {
        (doc_id, text, len(text), "theirs"): 1 for doc_id, text in expected.items()
    }


def test_pipeline_handles_empty_corpus(spark, folder):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
    ]
    assert result_df.isEmpty()
