"""End-to-end CLI tests, from file ingestion to reporting. The malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest

from forecourt.cli import EXIT_REJECTED, main
from tests.support import HEADER, make_csv_line, make_sale, create_sales_df, values


@pytest.fixture
def run(warehouse):
    def run_command(command: str, *args) -> int:
        return main(
            [
                command,
                warehouse.root,
                *map(str, args),
                "--schema-prefix",
                warehouse.schema_prefix,
            ]
        )

    return run_command


def test_files_are_landed_loaded_and_checked(warehouse, run, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "sales.csv").write_text(
        "\n".join([HEADER, make_csv_line(revenue=1), make_csv_line(revenue=2), "?"])
    )
    assert run("land", tmp_path / "inbox", "--all-or-nothing") == EXIT_REJECTED
    assert "sales.csv" in capsys.readouterr().out
    assert run("watch", tmp_path / "inbox") == 0
    assert run("load", "--fact", "strict_merge") == EXIT_REJECTED
    assert run("load", "--fact", "merge") == 0
    assert values(warehouse.fact.read(), "revenue") == [3]
    assert run("check") == 0

    (tmp_path / "late.csv").write_text("\n".join([HEADER, make_csv_line()]))
    assert run("land", tmp_path / "late.csv", "--skip-redelivered") == 0
    assert run("check") == EXIT_REJECTED
    assert "changed in the source after loading: 1" in capsys.readouterr().out

    assert run("status") == 0
    status = json.loads(capsys.readouterr().out)
    assert status["watermark"] == "DT001"
    assert {"silver.car_sales", "gold.dim_branch", "gold.fact_sales"} <= status[
        "tables"
    ].keys()


def test_parquet_source_is_backfilled_and_compacted(spark, warehouse, run, tmp_path):
    create_sales_df(spark, make_sale(), make_sale(date_id="DT002")).write.parquet(
        str(tmp_path / "source")
    )
    assert run("backfill", "--windows", 2, "--parquet", tmp_path / "source") == 0
    assert len(warehouse.bronze.batches()) == 2
    assert run("compact") == 0
    assert len(warehouse.bronze.batches()) == 1


def test_stream_processes_available_files(spark, warehouse, run, tmp_path):
    create_sales_df(spark, make_sale(), make_sale(revenue=1)).write.parquet(
        str(tmp_path / "inbox")
    )
    assert run("stream", "category-weeks", tmp_path / "inbox") == 0
    assert values(
        spark.table(warehouse.sql_name("gold", "category_weeks")), "revenue"
    ) == [1001]


def test_load_rejects_unknown_source_table(run):
    with pytest.raises(SystemExit, match="misspelt"):
        run("load", "--table", "misspelt")
