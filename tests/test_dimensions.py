"""Tests that dimension loads preserve surrogate keys, apply the latest names and never assign a key already in use."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from forecourt.plans.dimensions import RunMode, upsert_dimension
from forecourt.plans.fact import stored_form
from forecourt.plans.history import get_history_table, merge_history
from forecourt.plans.rekey import rekey_dimension
from forecourt.schemas import BRANCH, FACT_SCHEMA, MODEL
from forecourt.sources.tables import LoadMarker
from tests.support import (
    row_counts,
    with_failing_tasks,
    create_df,
    make_sale,
    create_sales_df,
    values,
)


@pytest.fixture
def sales_of(spark):
    def build_sales_df(*rows):
        return create_sales_df(
            spark,
            *[
                make_sale(branch_id=branch_id, date_id=date_id, branch_name=name)
                for branch_id, date_id, name in rows
            ],
        )

    return build_sales_df


def write_branches(warehouse, *rows) -> None:
    warehouse.dimension(BRANCH).overwrite(
        create_df(warehouse.spark, rows, BRANCH.schema)
    )


def write_fact(warehouse, *branch_keys) -> None:
    warehouse.fact.overwrite(
        stored_form(
            create_df(
                warehouse.spark, [{BRANCH.key: key} for key in branch_keys], FACT_SCHEMA
            )
        )
    )


def branches(warehouse) -> list[tuple]:
    return sorted(
        row_counts(
            warehouse.spark.table(warehouse.sql_name("gold", "dim_branch"))
        ).elements()
    )


@pytest.mark.parametrize("is_stored", [False, True])
@pytest.mark.parametrize("mode", RunMode)
def test_both_modes_create_same_dimension_when_table_is_missing_or_empty(
    warehouse, sales_of, mode, is_stored
):
    if is_stored:
        write_branches(warehouse)
    renamed_branch_rows = [
        ("A", None, "Z"),
        ("A", "DT1", "Y"),
        ("A", "DT2", "B"),
        ("A", "DT2", "C"),
        ("A", "DT2", None),
    ]
    other_rows = [
        ("a", "DT1", "Old"),
        ("a", "DT2", None),
        ("", None, "Blank"),
        (None, "DT1", "No id"),
    ]
    upsert_dimension(
        warehouse, BRANCH, sales_of(*renamed_branch_rows, *other_rows), mode
    )
    assert branches(warehouse) == [(1, "", "Blank"), (2, "A", "C"), (3, "a", None)]


def test_upsert_preserves_existing_rows_and_keys_and_is_idempotent(
    warehouse, sales_of, large_tables
):
    write_branches(
        warehouse,
        (5, "B", "Old"),
        (6, None, "No id"),
        (7, "Gone", "Kept"),
        (2**40, "B", "Older"),
    )
    expected = [
        (5, "B", "New"),
        (6, None, "No id"),
        (7, "Gone", "Kept"),
        (2**40, "B", "New"),
        (2**40 + 1, "A", "A"),
    ]
    for _ in range(2):
        upsert_dimension(
            warehouse,
            BRANCH,
            sales_of(("B", "DT1", "New"), ("A", "DT1", "A"), (None, "DT1", "X")),
        )
        assert branches(warehouse) == expected


def test_new_member_does_not_reuse_orphaned_fact_key(warehouse, sales_of):
    write_branches(warehouse, (1, "A", "A"))
    write_fact(warehouse, 1, 2, None)
    upsert_dimension(warehouse, BRANCH, sales_of(("A", "DT1", "A")))
    upsert_dimension(warehouse, BRANCH, sales_of(("B", "DT2", "B")))
    assert branches(warehouse) == [(1, "A", "A"), (3, "B", "B")]


def test_initial_mode_never_reuses_surrogate_keys(warehouse, sales_of):
    for sales_df in (
        sales_of(("A", "DT1", "A"), ("B", "DT1", "B")),
        sales_of(),
        sales_of(("C", "DT1", "C")),
    ):
        upsert_dimension(warehouse, BRANCH, sales_df, RunMode.INITIAL)
    assert branches(warehouse) == [(3, "C", "C")]


def test_unchanged_dimension_is_not_rewritten(spark, warehouse):
    table = warehouse.dimension(MODEL)
    upsert_dimension(warehouse, MODEL, create_sales_df(spark, make_sale()))
    folders = table.folders()
    upsert_dimension(
        warehouse,
        MODEL,
        create_sales_df(spark, make_sale()),
        mark=LoadMarker("feed", 1),
    )
    assert table.folders() == folders and table.has(LoadMarker("feed", 1))

    upsert_dimension(
        warehouse, MODEL, create_sales_df(spark, make_sale(model_id="Cab-M2"))
    )
    assert row_counts(table.read()) == Counter(
        [(1, "Van-M1", "Van"), (2, "Cab-M2", "Cab")]
    )


def test_upsert_of_existing_members_rewrites_only_on_name_change(warehouse, sales_of):
    table = warehouse.dimension(BRANCH)
    upsert_dimension(
        warehouse,
        BRANCH,
        sales_of(("A", "DT1", "Same"), ("B", "DT1", None), ("C", "DT1", "C")),
    )
    folders = table.folders()
    upsert_dimension(
        warehouse, BRANCH, sales_of(("A", "DT2", "Same"), ("B", "DT2", None))
    )
    assert table.folders() == folders

    upsert_dimension(warehouse, BRANCH, sales_of(("A", "DT3", None)))
    assert branches(warehouse) == [(1, "A", None), (2, "B", None), (3, "C", "C")]


def test_failed_upsert_leaves_dimension_unchanged(warehouse, sales_of):
    write_branches(warehouse, (1, "A", "Old"))
    with pytest.raises(Exception, match="planned failure"):
        upsert_dimension(
            warehouse, BRANCH, with_failing_tasks(sales_of(("A", "DT1", "New")))
        )
    assert branches(warehouse) == [(1, "A", "Old")]


@pytest.mark.parametrize("seed", range(3))
def test_history_is_independent_of_batching_order_and_replays(
    warehouse, sales_of, seed
):
    rows = [
        ("A", "DT1", "X"),
        ("A", "DT2", "X"),
        ("A", "DT2", "Y"),
        ("A", "DT3", "Y"),
        ("A", "DT4", None),
    ]
    rows += [("A", "DT5", "X"), ("B", "DT5", "Z"), ("B", None, "Q")]
    Random(seed).shuffle(rows)
    for batch in ([("A", "DT1", "X"), ("A", "DT5", "X")], rows[:4], rows[3:]):
        merge_history(warehouse, BRANCH, sales_of(*batch))
    assert row_counts(get_history_table(warehouse, BRANCH).read()) == {
        ("A", 1, "X", "DT1", "DT2", False): 1,
        ("A", 2, "Y", "DT2", "DT5", False): 1,
        ("A", 3, "X", "DT5", None, True): 1,
        ("B", 1, "Z", "DT5", None, True): 1,
    }


def test_rekey_updates_dimension_and_fact_atomically(warehouse, sales_of, monkeypatch):
    original_rows = [
        (10, "B", "First"),
        (20, "A", "A"),
        (30, "B", "Second"),
        (40, None, "No id"),
    ]
    write_branches(warehouse, *original_rows)
    write_fact(warehouse, 10, 20, 30, 40, 50)
    state_before = warehouse.store.all_current()

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planned failure"
    ):
        patch.setattr(
            "forecourt.plans.rekey.stored_form",
            lambda fact_df: with_failing_tasks(stored_form(fact_df)),
        )
        rekey_dimension(warehouse, BRANCH)
    assert warehouse.store.all_current() == state_before
    assert branches(warehouse) == original_rows

    rekey_dimension(warehouse, BRANCH)
    upsert_dimension(warehouse, BRANCH, sales_of(("C", "DT1", "C")))
    assert branches(warehouse) == [(1, "A", "A"), (2, "B", "First"), (3, "C", "C")]
    assert values(warehouse.fact.read(), BRANCH.key) == [None, None, 1, 2, 2]
