"""Test that table writes are atomic and that the SQL catalog stays consistent with the table API."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from forecourt.operators.merge import covering, upsert
from forecourt.queries.rehearsal import reopen_warehouse
from forecourt.schemas import INT, TEXT, build_schema
from forecourt.sources.tables import LoadMarker
from forecourt.sources.warehouse import Warehouse
from tests.support import row_counts, get_file_mtimes, with_failing_tasks, create_df

SCHEMA = build_schema(name=TEXT, amount=INT, year=INT)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, records, SCHEMA)


def sql_row_counts(warehouse) -> Counter:
    return row_counts(
        warehouse.spark.table(warehouse.sql_name("gold", "things")),
        *SCHEMA.fieldNames(),
    )


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    table = warehouse.table("gold", "things", SCHEMA)
    assert not table.exists()
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()


def test_self_overwrite_preserves_snapshot_for_existing_readers(warehouse, rows):
    table = warehouse.table("gold", "things", SCHEMA)
    table.overwrite(rows(("a", 1, 2023), ("b", 2, 2023)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("amount = 2"))

    assert (
        row_counts(table.read())
        == sql_row_counts(warehouse)
        == Counter([("b", 2, 2023)])
    )
    assert snapshot_df.count() == 2


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table("gold", "things", SCHEMA, appendable=True)
    table.overwrite(rows(("a", 1, 2023)))
    for write in (table.overwrite, table.append):
        with pytest.raises(Exception, match="planned failure"):
            write(with_failing_tasks(rows(("b", 2, 2024))), LoadMarker("feed", 1))

    assert (
        row_counts(table.read())
        == sql_row_counts(warehouse)
        == Counter([("a", 1, 2023)])
    )
    assert not table.has(LoadMarker("feed", 1))


def test_append_is_idempotent_per_feed_and_load(warehouse, rows):
    table = warehouse.table("gold", "things", SCHEMA, ["year"], appendable=True)
    for marker in (
        LoadMarker("east", 0),
        LoadMarker("east", 0),
        LoadMarker("east", 1),
        LoadMarker("east", 0),
        LoadMarker("west", 0),
    ):
        table.append(rows((marker.feed, marker.number, None)), marker)
    expected = Counter([("east", 0, None), ("east", 1, None), ("west", 0, None)])
    assert row_counts(table.read()) == sql_row_counts(warehouse) == expected


def test_merge_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.table("gold", "things", SCHEMA, ["year"], appendable=True)
    table.overwrite(
        rows(
            ("a", 1, 2022),
            ("b", 1, 2023),
            ("c", 1, 2023),
            ("d", 1, None),
            ("e", 1, None),
        )
    )
    mtimes_before = get_file_mtimes(table.read())
    incoming = [("b", 2, 2023), ("d", 2, None), ("f", 2, -1), ("g", 2, 2022)]
    table.merge(
        rows(*incoming),
        partial(upsert, keys=["name"]),
        affected=partial(covering, columns=["name"]),
    )

    expected = [("a", 1, 2022), ("c", 1, 2023), ("e", 1, None), *incoming]
    assert row_counts(table.read()) == sql_row_counts(warehouse) == Counter(expected)
    ((unchanged_path, _),) = (
        get_file_mtimes(table.read()).items() & mtimes_before.items()
    )
    assert "year=2022" in unchanged_path
    unused_partitions = [
        folder.rsplit("/", 1)[1] for folder in warehouse.unused_folders()
    ]
    assert unused_partitions == ["year=2023", "year=__HIVE_DEFAULT_PARTITION__"]


def test_merge_can_empty_partition_with_special_characters_in_path(
    spark, rows, tmp_path
):
    table = Warehouse(spark, str(tmp_path / "a b%41+")).table(
        "other", "things", SCHEMA, ["name"], appendable=True
    )
    table.overwrite(rows(("50% a/b+c", 1, 2022), ("kept", 1, 2023)))
    table.merge(
        rows(("moved", 2, 2022)),
        partial(upsert, keys=["year"]),
        affected=partial(covering, columns=["year"]),
    )
    assert row_counts(table.read()) == Counter([("moved", 2, 2022), ("kept", 1, 2023)])


def test_merge_does_not_modify_registered_external_files(warehouse, rows, tmp_path):
    rows(("a", 1, 2022)).write.parquet(str(tmp_path / "inherited"))
    table = warehouse.table("gold", "things", SCHEMA, ["year"])
    table.adopt(str(tmp_path / "inherited"))
    external_df = table.read()
    mtimes_before = get_file_mtimes(external_df)
    table.merge(rows(("b", 2, 2023)), partial(upsert, keys=["name"]))

    assert row_counts(table.read()) == Counter([("a", 1, 2022), ("b", 2, 2023)])
    assert get_file_mtimes(external_df) == mtimes_before
    assert warehouse.unused_folders() == []


@pytest.mark.parametrize("appendable", [False, True])
def test_catalog_update_preserves_custom_table_properties(
    spark, warehouse, rows, appendable
):
    table = warehouse.table("gold", "things", SCHEMA, appendable=appendable)
    table_name = warehouse.sql_name("gold", "things")
    table.overwrite(rows(("a", 1, 2023)))
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (team = 'sales')")
    assert sql_row_counts(warehouse) == Counter([("a", 1, 2023)])

    (table.append if appendable else table.overwrite)(rows(("b", 2, 2024)))
    assert ("b", 2, 2024) in sql_row_counts(warehouse) == row_counts(table.read())
    reopen_warehouse(warehouse).set_up()
    assert ("team", "sales") in row_counts(
        spark.sql(f"SHOW TBLPROPERTIES {table_name}")
    )


def test_setup_restores_missing_catalog_entries(spark, warehouse, rows):
    warehouse.table("gold", "things", SCHEMA).overwrite(rows(("a", 1, 2023)))
    spark.sql(f"DROP TABLE {warehouse.sql_name('gold', 'things')}")
    reopen_warehouse(warehouse).set_up()
    assert sql_row_counts(warehouse) == Counter([("a", 1, 2023)])


def test_overwrite_rejects_managed_table_with_same_name(warehouse, rows):
    rows(("theirs", 1, 2023)).write.saveAsTable(warehouse.sql_name("gold", "things"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.table("gold", "things", SCHEMA).overwrite(rows(("ours", 1, 2023)))
    assert sql_row_counts(warehouse) == Counter([("theirs", 1, 2023)])


def test_watermark_is_monotonic_and_visible_to_other_instances(warehouse):
    other_warehouse = reopen_warehouse(warehouse)
    assert other_warehouse.watermark() is None
    for date_id in ("DT002", None, "DT001"):
        warehouse.advance_watermark(date_id)
    assert other_warehouse.watermark() == "DT002"
