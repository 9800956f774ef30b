"""Tests for GRU gradients and language identification on unseen text."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.gru import PADDING, GruNetwork
from forecourt.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from forecourt.llm.queries import document_languages
from tests.llm.corpora import BLANK_TEXTS, documents, read_sample_rows
from tests.support import row_counts, create_df, values

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"ka": ["kal", "mot", "sir"], "la": ["lak", "tom", "ris"]}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, generate_text(lang, 40, doc_id), lang)
        for doc_id, lang in enumerate(["ka"] * 40 + ["la"] * 4)
    ]
    return create_df(
        spark,
        [*rows, rows[0], (None, None, "la"), (90, "123", "digits"), (91, "zzz", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=120)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GruNetwork(
        *[weights.astype(float) for weights in GruNetwork.initial(3, 2, rng)]
    )
    windows = rng.integers(0, 4, (3, 6)).astype(np.uint8)
    windows[0, 4:] = PADDING
    targets = np.array([[1, 0, 0.5], [0, 1, 0.5]])

    def compute_loss(weights: GruNetwork) -> float:
        probabilities = weights.label(windows)
        return (
            -(targets * np.log(np.where(probabilities > 0, probabilities, 1))).sum()
            / (windows != PADDING).sum()
        )

    for name, gradient in network.gradient(windows, targets)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, step), rel=1e-5
        ), name


def test_long_text_is_scored_without_truncation(model):
    text = generate_text("ka", 10_000) + " " + generate_text("la", 30_000)
    assert model.languages == ("ka", "la")
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(
        [0.25, 0.75], abs=0.03
    )


def test_texts_without_letters_are_undetermined_and_duplicates_are_labelled(
    spark, model
):
    rows = [(1, generate_text("ka", 9, 77)), (None, generate_text("la", 9, 78))] * 2 + [
        (2, text) for text in [*BLANK_TEXTS, "12 + 3"]
    ]
    predictions_df = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "round(score)", "key"
    )
    assert row_counts(predictions_df) == {
        (1, "ka", 1, "theirs"): 2,
        (None, "la", 1, "theirs"): 2,
        (2, "und", 0, "theirs"): 4,
    }


def test_filter_keeps_mixed_language_text_and_drops_unknown_script(spark, model):
    texts = [
        generate_text("ka", 20),
        generate_text("la", 20),
        generate_text("ka", 22) + generate_text("la", 20),
        "これは文章です" * 9,
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    assert values(
        filter_by_language(docs_df.filter("doc_id != 3"), model), "doc_id"
    ) == [0, 1, 2]
    assert values(filter_by_language(docs_df, model, min_score=0.8), "doc_id") == [0, 1]
    assert row_counts(filter_by_language(docs_df, model, 0.8, ["la"])) == row_counts(
        docs_df.filter("doc_id = 1")
    )


def test_training_sample_is_independent_of_partitioning(labelled):
    first, second = (
        train_language_model(labelled.repartition(n_partitions), 6, steps=2)
        for n_partitions in (1, 5)
    )
    assert first.languages == second.languages
    assert all(map(np.array_equal, first.network, second.network))


def test_handles_empty_training_set_or_corpus(spark, model):
    untrained_model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert row_counts(
        identify_languages(documents(spark, [(1, "kal")]), untrained_model),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_meets_overall_and_per_language_targets(spark, corpus):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(corpus, "documents")
    }
    predictions = document_languages(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out_counts = Counter(labels[row.doc_id] for row in predictions if row.held_out)
    correct_counts = Counter(
        row.lang_pred
        for row in predictions
        if row.held_out and row.lang_pred == labels[row.doc_id]
    )
    assert correct_counts.total() >= 0.97 * held_out_counts.total()
    assert all(
        correct_counts[lang] >= 0.9 * count for lang, count in held_out_counts.items()
    )
