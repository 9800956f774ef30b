"""Tests for landing CSV files from disk. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest

from forecourt.plans.landing import land_files, land_new_files
from forecourt.runtime.session import session_settings
from forecourt.sources.csv_files import open_csv_files
from tests.support import HEADER, row_counts, make_csv_line, make_sale, values


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox" / "east").mkdir(parents=True)
    return tmp_path / "inbox"


def write_landing_file(path, *lines: str) -> None:
    path.write_bytes("\r\n".join(lines).encode())


def test_parses_valid_lines_and_quarantines_invalid_lines_with_location_and_reason(
    warehouse, inbox
):
    invalid_number_line = make_csv_line(units_sold="two", sale_year="1.5")
    write_landing_file(
        inbox / "a b+c.csv",
        HEADER,
        make_csv_line(dealer_name='"Bay, \\"Old\\""'),
        "",
        invalid_number_line,
        "short",
    )
    write_landing_file(
        inbox / "east" / "b.csv", HEADER.replace("Revenue", "Takings"), make_csv_line()
    )
    source = warehouse.source_table()
    file_results_df = land_files(warehouse, str(inbox), source)

    assert row_counts(source.read()) == Counter(
        [("a b+c.csv", *make_sale(dealer_name='Bay, "Old"').values())]
    )
    assert set(row_counts(warehouse.quarantine.read())) == {
        ("a b+c.csv", 4, "number", "Units_Sold", invalid_number_line + "\r"),
        ("a b+c.csv", 5, "field_count", None, "short"),
        ("east/b.csv", 2, "header", None, make_csv_line()),
    }
    assert set(row_counts(file_results_df)) == {
        ("a b+c.csv", 3, 2, False),
        ("east/b.csv", 1, 1, False),
    }


def test_all_or_nothing_rejects_entire_file_with_invalid_line(warehouse, inbox):
    write_landing_file(inbox / "clean.csv", HEADER, make_csv_line(), make_csv_line())
    write_landing_file(inbox / "faulty.csv", HEADER, make_csv_line(), HEADER)
    source = warehouse.source_table()
    land_files(warehouse, str(inbox), source, all_or_nothing=True)

    assert values(source.read(), "file_name") == ["clean.csv", "clean.csv"]
    assert row_counts(warehouse.quarantine.read(), "file_name", "line_no") == Counter(
        [("faulty.csv", 3)]
    )


def test_files_are_deduplicated_by_content_regardless_of_name(warehouse, inbox):
    first_line = make_csv_line(revenue=1)
    second_line = make_csv_line(revenue=2)
    source = warehouse.source_table()
    write_landing_file(inbox / "b.csv", HEADER, first_line, second_line)
    write_landing_file(inbox / "c.csv", HEADER, second_line, "", first_line)
    land_new_files(warehouse, str(inbox), source)
    assert values(source.read(), "file_name") == ["b.csv", "b.csv"]

    (inbox / "file_name=a.csv").mkdir()
    write_landing_file(inbox / "file_name=a.csv" / "part-0", HEADER, first_line)
    write_landing_file(inbox / "file_name=a.csv" / "part-1", HEADER, second_line)
    write_landing_file(inbox / "cut.csv", HEADER, first_line)
    land_new_files(warehouse, str(inbox), source)
    assert values(source.read(), "file_name") == ["b.csv", "b.csv", "cut.csv"]


def test_permissive_retry_lands_rejected_file_exactly_once(warehouse, inbox):
    write_landing_file(inbox / "clean.csv", HEADER, make_csv_line())
    write_landing_file(inbox / "faulty.csv", HEADER, make_csv_line(), "short")
    source = warehouse.source_table()
    land_new_files(warehouse, str(inbox), source, all_or_nothing=True)
    assert values(source.read(), "file_name") == ["clean.csv"]
    for _ in range(2):
        land_new_files(warehouse, str(inbox), source)
        assert values(source.read(), "file_name") == ["clean.csv", "faulty.csv"]


def test_appends_single_files_with_gzip_compression_or_byte_order_mark(
    warehouse, inbox
):
    write_landing_file(inbox / "marked.csv", "\ufeff" + HEADER, make_csv_line())
    (inbox / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_csv_line()}\n".encode())
    )
    source = warehouse.source_table("other_name")
    for name in ("marked.csv", "packed.csv.gz"):
        land_files(warehouse, str(inbox / name), source)
    assert values(source.read(), "file_name") == ["marked.csv", "packed.csv.gz"]


def test_header_and_line_numbers_are_preserved_across_file_splits(
    spark, inbox, large_tables
):
    lines = (
        [HEADER]
        + [make_csv_line(revenue=i) if i % 9 else "" for i in range(1, 500)]
        + ["x" * 9000, make_csv_line()]
    )
    (inbox / "large.csv").write_text("\n".join(lines))
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, small_split_settings), open_csv_files(
        spark, str(inbox)
    ) as lines_df:
        actual = row_counts(
            lines_df, "line_no", "line_text", "is_header", "layout.is_valid"
        )
    assert actual == Counter(
        (line_no, text, line_no == 1, True)
        for line_no, text in enumerate(lines, start=1)
    )


def test_line_numbers_are_stable_when_parallelism_drops_between_scans(
    spark, inbox, large_tables
):
    lines = [HEADER] + [make_csv_line(revenue=i) for i in range(300)]
    (inbox / "large.csv").write_text("\n".join(lines))
    with session_settings(
        spark, {"spark.sql.files.openCostInBytes": "0"}
    ), open_csv_files(spark, str(inbox)) as lines_df:
        with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
            actual = row_counts(lines_df, "line_no", "line_text")
    assert actual == Counter(enumerate(lines, start=1))
