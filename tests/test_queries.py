"""Run every query on sample, edge-case and empty snapshots, comparing with reference SQL where available."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pyarrow as pa
import pytest

from forecourt.queries.registry import QUERIES
from forecourt.queries.streams_sql import STREAMED_DEALERS_WITHOUT_KEYS
from tests.snapshots import write_empty_snapshot, write_edge_case_snapshot
from tests.support import assert_same_table, connect_duckdb

SQL_BY_QUERY = {
    name: vars(import_module(f"{query.__module__}_sql")).get(name.upper())
    for name, query in QUERIES.items()
}

pytestmark = pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])


@pytest.fixture(scope="module")
def folders(sample_tables, tmp_path_factory) -> dict[str, Path]:
    return {
        "sample": sample_tables / "sf0.001",
        "odd": write_edge_case_snapshot(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result_of(spark, folders):
    """Return a cached query result lookup. All three snapshots run concurrently, as tiny jobs leave most cores idle."""
    futures_by_query: dict[str, dict[str, Future]] = {}

    def run_query(name: str, folder: Path) -> pa.Table:
        return QUERIES[name](spark, str(folder)).toArrow()

    def get_result(name: str, snapshot: str) -> pa.Table:
        if name not in futures_by_query:
            with ThreadPoolExecutor() as pool:
                futures_by_query[name] = {
                    snapshot_name: pool.submit(run_query, name, folder)
                    for snapshot_name, folder in folders.items()
                }
        return futures_by_query[name][snapshot].result()

    return get_result


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
def test_query_matches_reference_sql(result_of, folders, name, snapshot):
    assert_same_table(
        result_of(name, snapshot),
        connect_duckdb(folders[snapshot]).sql(SQL_BY_QUERY[name]).to_arrow_table(),
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_BY_QUERY[name]])
def test_query_without_reference_sql_is_empty_only_for_empty_input(
    result_of, name, snapshot
):
    result = result_of(name, snapshot)
    assert (result.num_rows == 0) == (snapshot == "empty")
    assert result.schema.types == result_of(name, "sample").schema.types
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert all(abs(value) < float("inf") for value in column.to_pylist())


def test_streaming_dealer_upsert_matches_batch_except_for_new_surrogate_keys(
    result_of, folders, snapshot
):
    result = result_of("stream_dim_dealer_upsert", snapshot)
    expected = (
        connect_duckdb(folders[snapshot])
        .sql(STREAMED_DEALERS_WITHOUT_KEYS)
        .to_arrow_table()
    )
    assert_same_table(result.drop_columns("dim_dealer_key"), expected)

    keys = result["dim_dealer_key"].to_pylist()
    existing_keys = set(result["prior_key"].drop_null().to_pylist())
    assert len(set(keys)) == len(keys)
    assert all(key > max(existing_keys, default=0) for key in set(keys) - existing_keys)
