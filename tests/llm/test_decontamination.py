"""Tests that injected benchmark items are detected with exact similarity scores and no false positives."""

from __future__ import annotations

import math
import re
from random import Random

import pytest
from pyspark.sql.functions import col

from forecourt.llm.decontamination import MatchConfig, decontaminate, flag_contamination
from forecourt.llm.queries import benchmark_contamination
from forecourt.llm.simhash import (
    block_keys,
    block_probe_masks,
    simhash,
    with_fingerprint,
)
from tests.llm.corpora import (
    BLANK_TEXTS,
    replace_words,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import row_counts, create_df, values


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, items, "item_id long, text string"))


def matches(spark, texts, items, config=MatchConfig()) -> list[list[tuple]]:
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items), config
    )
    return [
        [tuple(match) for match in row.matches] for row in sorted(flagged_df.collect())
    ]


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_simhash_is_bitwise_majority_of_hashes(spark):
    rng = Random(1)
    hash_lists = [[signed(rng.getrandbits(64)) for _ in range(52)], [-1] * 52, [0] * 52]
    windows = [
        (hashes, start, width)
        for hashes in hash_lists
        for start in (0, 3)
        for width in (1, 2, 7, 8, 25, 48, 49)
    ]
    df = create_df(spark, windows, "hashes array<long>, start int, width int")
    df = df.withColumn("checked", simhash("hashes", "start", "width", 49))
    for hashes, start, width, checked, fingerprint in with_fingerprint(
        df, "hashes", "start", "width", 49
    ).collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + width])
            for bit in range(64)
        ]
        assert (
            fingerprint
            == checked
            == signed(
                sum(
                    1 << bit
                    for bit, count in enumerate(bit_counts)
                    if 2 * count > width
                )
            )
        )


def test_overflow_checks_are_disabled_only_for_fingerprint(spark, capsys):
    def has_overflow_checks(df) -> bool:
        df.explain("codegen")
        return "addExact" in capsys.readouterr().out

    windows_df = spark.range(3).selectExpr(
        "array(id, id, id) AS hashes", "int(id) AS start", "int(id) AS width"
    )
    fingerprinted_df = with_fingerprint(windows_df, "hashes", "start", "width", 3)
    assert not has_overflow_checks(fingerprinted_df)
    assert has_overflow_checks(fingerprinted_df.selectExpr("fingerprint + 1"))


@pytest.mark.parametrize("radius", [0, 3, 7, 8])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    pairs = [
        (value, value ^ sum(1 << bit for bit in rng.sample(range(64), radius)))
        for value in fingerprints
    ]
    df = create_df(
        spark, [tuple(map(signed, pair)) for pair in pairs], "stored long, probe long"
    )
    for stored_keys, probe_keys in df.select(
        block_keys(col("stored")), block_keys(col("probe"))
    ).collect():
        assert {
            key ^ mask for key in stored_keys for mask in block_probe_masks(radius)
        } & set(probe_keys)


def test_partitioned_index_finds_exact_copies_at_any_length_and_offset(
    spark, large_tables
):
    items = [
        (length, generate_text(length, length))
        for length in (1, 2, 5, 8, 11, 12, 23, 24, 47, 48, 64, 150)
    ]
    cases = [(length, item, offset) for length, item in items for offset in range(17)]
    texts = [
        f"{generate_text(1000, offset)} {item} {generate_text(1001, offset % 2)}"
        for _, item, offset in cases
    ]
    actual = matches(spark, texts, items, MatchConfig(max_index_rows=8000))
    assert actual == [[(length, offset, 1.0)] for length, _, offset in cases]


def test_modified_copies_get_exact_similarity_without_false_positives(spark):
    item = generate_text(1, 46)
    texts = [
        item.upper().replace(" ", ",\n"),
        replace_words(item, 20),
        " ".join(item.split()[4:]),
        f"{generate_text(2, 200_000)} {item} {item}",
        " ".join(reversed(item.split())),
        *BLANK_TEXTS,
    ]
    actual = matches(
        spark,
        texts,
        [(8, item), (7, item.title()), (None, item), (9, None), (10, "?!")],
    )
    assert actual == [
        [(7, 0, 1.0)],
        [(7, 0, 41 / 47)],
        [(7, 0, 40 / 44)],
        [(7, 200_000, 1.0)],
        [],
        [],
        [],
        [],
    ]


def test_excerpt_with_half_the_shingles_of_long_item_matches(spark):
    texts = [
        f"{generate_text(3, 99)} {generate_text(1, length)} {generate_text(2, 99)}"
        for length in (62, 61)
    ]
    actual = matches(spark, texts, [(1, generate_text(1, 122))])
    assert [
        [similarity for *_, similarity in doc_matches] for doc_matches in actual
    ] == [[1 / 3], []]


@pytest.mark.parametrize("share, around", [(1 / 2, 70), (2 / 3, 70), (1 / 3, 0)])
def test_excerpt_meeting_threshold_matches_at_any_item_offset(spark, share, around):
    items = [
        (length, generate_text(length, length)) for length in (*range(15, 60), 65, 137)
    ]
    texts, expected = [], []
    for length, item in items:
        n_shingles = length - 2
        n_shared = math.ceil(share * n_shingles)
        for offset in range(n_shingles - n_shared + 1):
            excerpt = " ".join(item.split()[offset : offset + n_shared + 2])
            texts.append(
                f"{generate_text(1000, around and around + len(texts) % 13)} {excerpt} {generate_text(1001, around)}"
            )
            expected.append(
                [
                    (
                        length,
                        n_shared
                        / (2 * n_shingles - n_shared if around else n_shingles),
                    )
                ]
            )
    assert [
        [(item_id, similarity) for item_id, _, similarity in doc_matches]
        for doc_matches in matches(spark, texts, items)
    ] == expected


def test_short_excerpt_with_sufficient_weight_matches(spark):
    items = [
        (item_id, f"{generate_text(1, 30)} {generate_text(item_id, 6)}")
        for item_id in range(2, 12)
    ]
    assert matches(spark, [generate_text(2, 5), generate_text(2, 4)], items) == [
        [(2, 0, 3 / 8.8)],
        [],
    ]


def test_shared_template_alone_does_not_match(spark):
    template = generate_text(1, 30)
    items = [
        (item_id, f"{template} {generate_text(item_id, 6)}") for item_id in range(2, 12)
    ]
    assert matches(
        spark, [f"{template} {generate_text(99, 6)}", items[0][1]], items
    ) == [[], [(2, 0, 1.0)]]


def test_decontaminate_filters_by_text_regardless_of_id(spark):
    item = generate_text(1, 20)
    clean_rows = [(1, generate_text(2, 30)), (1, generate_text(2, 30)), (None, None)]
    docs_df = documents(spark, [(1, item), (None, item), *clean_rows])
    assert row_counts(
        decontaminate(docs_df, benchmark(spark, [(None, item)]))
    ) == row_counts(documents(spark, clean_rows))


def test_handles_empty_corpus_or_benchmark(spark):
    assert matches(spark, ["some text"], []) == [[]]
    assert matches(spark, [], [(1, "some text")]) == []


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, corpus):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_sample_rows(corpus, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(corpus, "documents")
    }
    expected_ids = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    assert (
        expected_ids
        and values(
            benchmark_contamination(spark, corpus).filter("contaminated"), "doc_id"
        )
        == expected_ids
    )
