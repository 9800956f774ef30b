"""Test snapshot builders: from given rows, empty, or from deliberately malformed synthetic data."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from forecourt.schemas import (
    BRONZE_SCHEMA,
    CSV_HEADER,
    CSV_LINES_SCHEMA,
    DIMENSIONS,
    FACT_SCHEMA,
    SALES_SCHEMA,
    WATERMARK_SCHEMA,
)
from tests.support import HEADER, create_arrow_table, make_csv_line, make_sale

_SCHEMAS = {
    "car_source": SALES_SCHEMA,
    "partner_sales": SALES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "load_watermark": WATERMARK_SCHEMA,
    "bronze_rows": BRONZE_SCHEMA,
    "prior_fact": FACT_SCHEMA,
    **{f"prior_{dimension.table}": dimension.schema for dimension in DIMENSIONS},
}
_NON_EXPORTED_COLUMNS = ("model_category", "revenue_per_unit")

_WATERMARK = "DT040"
_NAMES = ["North Cars", "North Car", "South Cars", "Quay Motors"]
_EDGE_CASE_NAMES = [
    "",
    "  ",
    " north  CARS",
    "Nörth Cars",
    "No\u0308rth Cars",
    'A "b", c\\',
    "😀",
    "😁",
    "\ue000",
]
_LONG_NAMES = ["x" * 1500, "x" * 700 + "y" + "x" * 799]
# Maps each sales column to (typical values, edge-case values).
_VALUES_BY_COLUMN = {
    "branch_id": (
        [f"BR{i}" for i in range(12)],
        ["", " ", "br1", "BR1 ", " BR1", "BR😀", "BR\ue000", "BR'1"],
    ),
    "dealer_id": ([f"DL{i}" for i in range(6)], ["", "dl1", "DL1 ", "DLÉ"]),
    "model_id": (
        ["Van-M1", "Van-M2", "Cab-M3", "Cab-M4", "Ute-M5"],
        ["", "-M1", "Van-M-6", "Solo", "van-M1", "-"],
    ),
    "revenue": (range(9_000, 12_000, 50), [0, -9_000, 1, 1_000_000, 10**15]),
    "units_sold": ([1, 1, 2, 3], [0, -1, 40]),
    "date_id": (
        [f"DT{i:03d}" for i in range(1, 51)],
        [
            "",
            "DT9",
            "DT00045",
            "dt005",
            "DT040 ",
            "DT040\t",
            "DT04'",
            "TBD",
            "DT" + "9" * 19,
            "DT😀",
            "DT\ue000",
        ],
    ),
    "sale_day": (range(1, 32), [0, -1, 32]),
    "sale_month": (range(1, 13), [0, 13, -(2**31)]),
    "sale_year": (
        [2021, 2023, 2023, 2024],
        [0, 1, 1582, 1900, 9999, 10_000, -5, 2**31 - 1, -(2**31)],
    ),
    "branch_name": (_NAMES, _EDGE_CASE_NAMES + _LONG_NAMES),
    "dealer_name": (_NAMES, _EDGE_CASE_NAMES + _LONG_NAMES),
}


def write_empty_snapshot(folder: Path) -> Path:
    return write_snapshot(folder, {})


def write_edge_case_snapshot(folder: Path) -> Path:
    """Write a snapshot where a third of the sales are identical and most others have a null or edge-case value."""
    rng = Random(7)
    sales = [_random_sale(rng) for _ in range(600)] + [make_sale()] * 300
    rng.shuffle(sales)
    loaded_sales = [
        row for row in sales if rng.random() < 0.8 and (row["date_id"] or "") <= "DT043"
    ]
    deleted_sales = [_random_sale(rng) for _ in range(10)]
    tables = {
        "car_source": sales,
        "partner_sales": loaded_sales,
        "csv_lines": _csv_lines(),
        "load_watermark": [("DT010",), (None,), (_WATERMARK,), (_WATERMARK,)],
        "bronze_rows": [
            row | {"batch_name": rng.choice(["run_1", "run_2"])}
            for row in loaded_sales + deleted_sales
        ],
    }
    key_choices = {}
    for dimension in DIMENSIONS:
        # Sample with replacement so that some IDs are duplicated and others are missing.
        members = [_random_sale(rng) for _ in _VALUES_BY_COLUMN[dimension.id][0]] + [
            make_sale(),
            make_sale(),
            {},
        ]
        dimension_rows = [
            member | {dimension.key: (i - 1) * 2**33 + i}
            for i, member in enumerate(members)
        ]
        tables[f"prior_{dimension.table}"] = dimension_rows
        key_choices[dimension.key] = [row[dimension.key] for row in dimension_rows] + [
            None,
            dimension_rows[-1][dimension.key] + 1,
        ]
    fact_rows = [
        row | {key: rng.choice(choices) for key, choices in key_choices.items()}
        for row in loaded_sales
    ]
    default_fact_row = make_sale() | {
        dim.key: min(
            row[dim.key]
            for row in tables[f"prior_{dim.table}"]
            if row.get(dim.id) == make_sale()[dim.id]
        )
        for dim in DIMENSIONS
    }
    tables["prior_fact"] = fact_rows + fact_rows[:20] + [default_fact_row] * 2 + [{}]
    return write_snapshot(folder, tables)


def _random_sale(rng: Random) -> dict:
    def sample_value(typical_values, edge_case_values):
        return rng.choice(
            rng.choices([typical_values, edge_case_values, [None]], [80, 15, 5])[0]
        )

    return {
        column: sample_value(*choices) for column, choices in _VALUES_BY_COLUMN.items()
    }


def _csv_lines() -> list[tuple]:
    valid_lines = [
        make_csv_line(),
        make_csv_line() + "\r",
        make_csv_line(
            branch_name='"Bay, \\"Old\\" \\\\"',
            dealer_name="C:\\cars",
            revenue='" +12 "',
        ),
        make_csv_line(
            branch_id='""', dealer_id="", revenue="", date_id="DT002", sale_day="-0"
        ),
        make_csv_line(branch_name=" Größe 😀 ", date_id="", sale_year=2**31 - 1),
    ]
    invalid_numbers = ["ten", "1.0", "1e3", 2**63, " ", "\t1", "١"]
    invalid_lines = [
        HEADER,
        "short",
        make_csv_line() + ",more",
        make_csv_line(sale_day=2**31),
        *[make_csv_line(revenue=n) for n in invalid_numbers],
    ]
    lines_by_file = {
        "good.csv": [HEADER + "\r", *valid_lines, "", "\r"],
        "again 100%+1.csv": [HEADER, *reversed(valid_lines)],
        "_cut/short.csv": [HEADER, *valid_lines[1:]],
        "größe.csv": [HEADER, *valid_lines, *invalid_lines],
        "": [HEADER.lower(), make_csv_line()],
        "reversed.csv": [
            ",".join(f'"{name}"' for name in CSV_HEADER[::-1]),
            ",".join(make_csv_line().split(",")[::-1]),
        ],
        "extra.csv": [f"Note,{HEADER},Note", f"a,{make_csv_line()},b"],
        "twice.csv": [f"{HEADER},revenue", make_csv_line() + ",5"],
        "lacking.csv": [HEADER.replace("Day,", ""), make_csv_line()],
        "marked.csv": ["\ufeff" + HEADER, make_csv_line()],
        "ü" * 300: [HEADER, make_csv_line(revenue=300)],
        "header_only.csv": [HEADER],
        "no_header.csv": ["", make_csv_line()],
    }
    # Line numbers only define the ordering, so they need not be consecutive.
    return [
        (name, i * 70_000 - 1, text)
        for name, lines in lines_by_file.items()
        for i, text in enumerate(lines)
    ]


def write_snapshot(folder: Path, tables: dict) -> Path:
    """Write every snapshot table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in _SCHEMAS.items():
        table = create_arrow_table(tables.get(name, ()), schema)
        exported_columns = [
            column
            for column in table.column_names
            if column not in _NON_EXPORTED_COLUMNS
        ]
        pq.write_table(table.select(exported_columns), folder / f"{name}.parquet")
    return folder
