"""Tests comparing column expressions with plain Python results. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product
from random import Random

from pyspark.sql.functions import col

from forecourt.functions.csv import (
    header_layout,
    split_fields,
    strict_integer,
    without_carriage_return,
)
from forecourt.functions.dates import sale_date, week_start
from forecourt.functions.sales import checksum, model_category, revenue_per_unit
from forecourt.functions.text import embedded_number, normalised
from forecourt.schemas import CSV_HEADER, INT, LONG
from tests.support import HEADER, create_df


def apply_to_texts(spark, column_func, texts, *args) -> dict:
    """Apply ``column_func`` to each string and return a mapping from input to result."""
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_func(col("text"), *args)).collect())


def test_split_fields_round_trips_quoted_values(spark):
    rng = Random(1)

    def serialize_field(field: str) -> str:
        if "," in field or '"' in field or rng.random() < 0.3:
            return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return field

    def generate_field() -> str:
        return "".join(rng.choices('a ,"\\é😀\r', k=rng.randrange(5)))

    records = [
        [generate_field() for _ in range(rng.randint(1, 5))] for _ in range(500)
    ] + [['", ' * 50_000, ""]]
    expected = {",".join(map(serialize_field, record)): record for record in records}
    assert apply_to_texts(spark, split_fields, expected) == expected


def test_only_one_trailing_carriage_return_is_stripped(spark):
    expected = {"a\r": "a", "a\r\r": "a\r", "a\rb": "a\rb", "\r": "", "": ""}
    assert apply_to_texts(spark, without_carriage_return, expected) == expected


def test_integers_are_parsed_strictly(spark):
    valid_cases = {
        " +12 ": 12,
        "-0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected = valid_cases | dict.fromkeys(
        ["", " ", "+", "1.0", "1e3", "1 2", "\t1", "1\n", "١", "12L", str(2**63), None]
    )
    assert apply_to_texts(spark, strict_integer, expected, LONG) == expected
    assert apply_to_texts(spark, strict_integer, [str(2**31)], INT) == {
        str(2**31): None
    }


def test_header_requires_each_mapped_column_once_ignoring_order_and_case(spark):
    reversed_header = (
        ",".join(f'"{name.upper()}"' for name in reversed(CSV_HEADER)) + "\r"
    )
    invalid_headers = [
        HEADER + ",year",
        HEADER.replace("Day,", ""),
        HEADER.replace("Day", " Day"),
        "",
    ]
    layouts = apply_to_texts(
        spark, header_layout, [HEADER, reversed_header, *invalid_headers]
    )

    assert tuple(layouts[HEADER]) == (12, list(range(11)), True)
    assert tuple(layouts[reversed_header]) == (12, list(range(11, 0, -1)), True)
    assert not any(layouts[header].is_valid for header in invalid_headers)


def test_sale_dates_and_weeks_follow_gregorian_calendar(spark):
    def get_expected_dates(year, month, day):
        try:
            calendar_date = date(year, month, day)
        except (TypeError, ValueError):
            return None, None
        return calendar_date, calendar_date - timedelta(calendar_date.weekday())

    years = [None, -1, 0, 1, 1582, 1900, 2000, 2023, 9999, 10_000]
    months = [None, 0, 1, 2, 10, 12, 13]
    cases = list(product(years, months, [None, -(2**31), 0, 1, 10, 29, 31, 32]))
    sales_df = create_df(spark, cases, "sale_year int, sale_month int, sale_day int")
    actual = {
        row[:3]: row[3:]
        for row in sales_df.select("*", sale_date(), week_start(sale_date())).collect()
    }
    assert actual == {case: get_expected_dates(*case) for case in cases}


def test_model_category_is_prefix_before_first_hyphen(spark):
    expected = {
        "Van-M1": "Van",
        "Van-M-1": "Van",
        "Solo": "Solo",
        "-M1": "",
        " van -M1": " van ",
        "": "",
        None: None,
    }
    models_df = create_df(
        spark, [(model_id,) for model_id in expected], "model_id string"
    )
    assert dict(models_df.select("model_id", model_category()).collect()) == expected


def test_revenue_per_unit_is_unrounded_and_null_without_units(spark):
    expected = {
        (10, 4): 2.5,
        (-10, -1): 10.0,
        (10, 0): None,
        (None, 1): None,
        (1, None): None,
    }
    sales_df = create_df(spark, expected, "revenue long, units_sold long")
    assert {
        row[:2]: row[2] for row in sales_df.select("*", revenue_per_unit()).collect()
    } == expected


def test_normalisation_affects_only_ascii_letters_and_spaces(spark):
    expected = {
        "  North   CARS ": "north cars",
        "ÉTOILE": "Étoile",
        "\ta\u00a0 b": "\ta\u00a0 b",
        "  ": None,
    }
    assert apply_to_texts(spark, normalised, expected) == expected


def test_embedded_number_requires_one_to_eighteen_ascii_digits(spark):
    expected = {
        "DT012": 12,
        "2024-1x": 20241,
        "9" * 18: 10**18 - 1,
        "0" * 19: None,
        "TBD": None,
        "١": None,
    }
    assert apply_to_texts(spark, embedded_number, expected) == expected


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    groups = {
        "original": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "tripled": [("a", None), ("b", "c"), ("b", "c"), ("b", "c")],
        "null moved": [(None, "a"), ("b", "c")],
    }
    df = create_df(
        spark,
        [(name, *row) for name in groups for row in groups[name]],
        "name string, x string, y string",
    )
    checksums = {
        name: tuple(value)
        for name, value in df.groupBy("name").agg(checksum("x", "y")).collect()
    }
    assert checksums["original"] == checksums["reordered"]
    assert len(set(checksums.values())) == 3
