"""Tests that substring deduplication by window doubling matches a brute-force count of full-length windows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import pytest

from forecourt.llm.queries import repeated_passages
from forecourt.llm.queries_sql import REPEATED_PASSAGES_SQL
from forecourt.llm.substrings import remove_repeated_substrings, window_lengths
from tests.llm.corpora import BLANK_TEXTS, replace_words, documents, generate_text
from tests.support import assert_same_table, row_counts, connect_duckdb


def deduplicate_brute_force(rows: list[tuple], length: int) -> Counter:
    tokenized = [(doc_id, (text or "").split()) for doc_id, text in rows]
    window_counts = Counter(
        tuple(words[i : i + length])
        for _, words in tokenized
        for i in range(len(words) - length + 1)
    )
    results = Counter()
    for doc_id, words in tokenized:
        starts = [
            i
            for i in range(len(words) - length + 1)
            if window_counts[tuple(words[i : i + length])] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        results[
            doc_id,
            len(words),
            len(removed_positions),
            tuple(word for i, word in enumerate(words) if i not in removed_positions),
        ] += 1
    return results


def deduplicate_by_doubling(spark, rows: list[tuple], *lengths: int) -> Counter:
    deduplicated = remove_repeated_substrings(
        documents(spark, rows), *lengths
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple((row.text or "").split()))
        for row in deduplicated
    )


def test_each_level_at_most_doubles_the_window():
    assert window_lengths(35, 8) == [9, 18, 35]
    assert window_lengths(7, 1) == [1, 2, 4, 7]
    assert window_lengths(5, 8) == [5]


def test_removes_repeated_passages_of_at_least_window_length(spark, large_tables):
    texts = [
        f"{generate_text(seed, 9)} {generate_text(size, size)}"
        for size in (34, 35, 36)
        for seed in (size + 9, size + 99)
    ]
    texts += [
        f"{generate_text(seed, seed % 5)} {generate_text(1, 50)} {generate_text(-seed, 3)}"
        for seed in range(1000, 1200)
    ]
    texts += [
        generate_text(2, 80),
        replace_words(generate_text(2, 80), 36),
        generate_text(3, 40),
        generate_text(3, 40).upper(),
        "a " * 35,
        "b " * 36,
    ]
    texts += [
        f"{generate_text(4, 100_000)} {generate_text(4, 40)}",
        generate_text(5, 20),
        generate_text(5, 20),
        *BLANK_TEXTS,
    ]
    rows = list(
        zip(
            [
                -(2**63),
                2**63 - 1,
                *Random(1).sample(range(-(2**61), 2**61), len(texts)),
            ],
            texts,
        )
    )
    assert deduplicate_by_doubling(spark, rows) == deduplicate_brute_force(rows, 35)


@pytest.mark.parametrize(("length", "shortest"), [(1, 1), (13, 1)])
def test_two_word_vocabulary_with_null_and_duplicate_ids_matches_brute_force(
    spark, length, shortest
):
    rng = Random(length)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(80)] + [
        "a c"
    ]
    rows = [(rng.choice([None, 1, 2]), text) for text in texts]
    rows += rows[:3]
    assert deduplicate_by_doubling(
        spark, rows, length, shortest
    ) == deduplicate_brute_force(rows, length)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(
        spark, [(1, " é\tx  y\nz\n\nend\xa0 x y z"), (2, "x\ny"), (3, None)]
    )
    actual = [
        (*row[:4], list(map(tuple, row.removed)))
        for row in sorted(remove_repeated_substrings(docs_df, 3).collect())
    ]
    assert actual == [
        (1, " é\tend\xa0 ", 8, 6, [(1, 4), (5, 8)]),
        (2, "x\ny", 2, 0, []),
        (3, None, 0, 0, []),
    ]


def test_empty_or_duplicate_free_corpus_is_unchanged(spark):
    assert row_counts(
        remove_repeated_substrings(documents(spark, [(1, generate_text(1, 99))])),
        "text",
    ) == {(generate_text(1, 99),): 1}
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, corpus):
    expected = connect_duckdb(Path(corpus)).sql(REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(repeated_passages(spark, corpus).toArrow(), expected)
