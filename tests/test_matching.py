"""Tests that dealer entity resolution uses supporting evidence, not names alone. Misspellings are synthetic."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

from forecourt.matching.dealers import build_master_list, resolve_dealers
from forecourt.schemas import DEALER
from tests.metrics import task_metrics
from tests.support import row_counts, create_df, make_sale, create_sales_df


def test_resolves_each_record_to_its_master_dealer(spark):
    harbour = ("DL1", "Harbour Supply")
    same_name = ("DL3", "Harbour Supply")
    quay = ("DL5", "Quay Trading")
    short_name = ("DL6", "Ora")
    competitor = ("DL9", "Oslo Ltd")
    high_overlap = ("DL11", "Uma")
    low_overlap = ("DL12", "Uma")
    # Maps each record to (branch ID of each sale, expected master, match evidence).
    records = {
        harbour: ("AAAAABBBB", harbour, "master"),
        (" dl1", "HARBOUR  SUPPLY"): ("B", harbour, "id"),
        ("DL1", None): ("C", harbour, "id"),
        ("DL2", "HarborSuply"): ("AB", harbour, "name_and_branches"),
        same_name: ("AAAXY", same_name, "master"),
        quay: ("AB", quay, "master"),
        short_name: ("MMMNNN", short_name, "master"),
        ("DL7", "Oba"): ("MN", short_name, "name_and_branches"),
        competitor: ("MMMMNNNN", competitor, "master"),
        # Matched transitively through DL7, which has a similar name and sells only at M and N.
        ("DL10", "Ora"): ("MNZZZ", short_name, "name_and_branches"),
        high_overlap: ("PPPQQQ", high_overlap, "master"),
        low_overlap: ("PQZZZ", low_overlap, "master"),
        (None, "quay trading"): ("G", quay, "name"),
        (None, "Harbour Supply"): ("A", (None, None), "unresolved"),
        (None, None): ("A", (None, None), "unresolved"),
    }
    sales = [
        make_sale(dealer_id=dealer_id, dealer_name=name, branch_id=branch)
        for (dealer_id, name), (branches, _, _) in records.items()
        for branch in branches
    ]
    existing_df = create_df(
        spark, [(1, "DL5", "Former Name"), (2, "DL8", "Retired")], DEALER.schema
    )
    resolved_df = resolve_dealers(create_sales_df(spark, *sales), existing_df)

    expected = [
        (*record, len(branches), *master, evidence)
        for record, (branches, master, evidence) in records.items()
    ]
    expected += [
        ("DL5", "Former Name", 0, *quay, "id"),
        ("DL8", "Retired", 0, "DL8", "Retired", "master"),
    ]
    assert row_counts(resolved_df) == Counter(expected)
    expected_masters = [
        (*harbour, 3, 4, 13),
        (*same_name, 1, 1, 5),
        (*quay, 1, 3, 3),
        ("DL8", "Retired", 1, 1, 0),
    ]
    expected_masters += [
        (*short_name, 3, 3, 13),
        (*competitor, 1, 1, 8),
        (*high_overlap, 1, 1, 6),
        (*low_overlap, 1, 1, 5),
    ]
    assert row_counts(build_master_list(resolved_df)) == Counter(expected_masters)


def resolve_master_ids(spark, dealers) -> dict[str, str]:
    sales = [
        make_sale(dealer_id=dealer_id, dealer_name=name, branch_id=branch)
        for dealer_id, name, branches in dealers
        for branch in branches
    ]
    resolved_df = resolve_dealers(
        create_sales_df(spark, *sales), create_df(spark, [], DEALER.schema)
    )
    return dict(resolved_df.select("dealer_id", "master_dealer_id").collect())


def test_matches_ids_despite_larger_same_name_dealers_or_no_shared_trigram(spark):
    dealers = [("DL1", "Harbour", "AAB"), ("DL2", "Harbour", "AB")]
    dealers += [("DL3", "Harbour", "AXXXX"), ("DL4", "Harbour", "BYYYY")]
    dealers += [("DL5", "Kora", "MMN"), ("DL6", "Coro", "MN")]
    expected = {
        "DL1": "DL1",
        "DL2": "DL1",
        "DL3": "DL3",
        "DL4": "DL4",
        "DL5": "DL5",
        "DL6": "DL5",
    }
    assert resolve_master_ids(spark, dealers) == expected


def test_finds_all_pairs_when_branches_span_multiple_tiles(spark, large_tables):
    names = [sha256(str(i).encode()).hexdigest()[:15] for i in range(600)]
    dealers = [(f"A{i}", name, "AAB") for i, name in enumerate(names)]
    dealers += [(f"B{i}", name, "AB") for i, name in enumerate(names)]
    dealers += [
        (f"C{branch}{i}", name, branch + main_branch * 4)
        for i, name in enumerate(names)
        for branch, main_branch in ("AX", "BY")
    ]
    assert resolve_master_ids(spark, dealers) == {
        dealer_id: f"A{dealer_id[1:]}" if dealer_id[0] == "B" else dealer_id
        for dealer_id, _, _ in dealers
    }


def test_master_uses_most_common_spelling_of_latest_name(spark):
    names = (
        [("DT1", "Old Town Cars")] * 5
        + [("DT2", "Quay Trading")] * 2
        + [("DT3", "Quay Tradng")]
    )
    sales_df = create_sales_df(
        spark,
        *[make_sale(date_id=date_id, dealer_name=name) for date_id, name in names],
    )
    assert row_counts(
        resolve_dealers(sales_df, create_df(spark, [], DEALER.schema)),
        "master_dealer_name",
    ) == {("Quay Trading",): 3}


def test_shuffle_records_do_not_grow_with_name_length_at_small_branches(
    spark, tmp_path
):
    def count_shuffle_records(name_length: int) -> int:
        names = [sha256(str(i).encode()).hexdigest()[:name_length] for i in range(100)]
        dealers = [
            (f"{prefix}{i}", name, [f"X{i}", f"Y{i}"])
            for i, name in enumerate(names)
            for prefix in "AB"
        ]
        with task_metrics(spark, tmp_path) as tasks:
            assert resolve_master_ids(spark, dealers) == {
                dealer_id: f"B{dealer_id[1:]}" for dealer_id, _, _ in dealers
            }
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    assert count_shuffle_records(60) < 1.1 * count_shuffle_records(6)
