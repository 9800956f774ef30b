"""Test data builders and order-insensitive comparison helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import CSV_HEADER, SALES_SCHEMA

HEADER = ",".join(CSV_HEADER)


def make_sale(**overrides) -> dict:
    """Return a default sale record with ``overrides`` applied."""
    defaults = (
        "BR1",
        "DL1",
        "Van-M1",
        1000,
        1,
        "DT001",
        15,
        6,
        2023,
        "North Cars",
        "Harbour Supply",
    )
    assert set(overrides) <= set(SALES_SCHEMA.fieldNames())
    return dict(zip(SALES_SCHEMA.fieldNames(), defaults)) | overrides


def make_csv_line(**overrides) -> str:
    """Format a :func:`make_sale` record as a CSV line matching ``HEADER``. Values are not quoted or escaped."""
    return ",".join(map(str, [*make_sale(**overrides).values(), "Make"]))


def create_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_sales_df(spark: SparkSession, *sales: Mapping) -> DataFrame:
    return create_df(spark, sales, SALES_SCHEMA)


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that the tasks computing it fail."""
    return df.repartition(2).where(
        assert_true(spark_partition_id() < 0, "planned failure").isNull()
    )


def with_first_attempt_failures(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task computing it fails at the end of its first attempt."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, as a tuple of ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def get_file_mtimes(df: DataFrame) -> dict[str, int]:
    """Map each input file of ``df`` to its modification time in nanoseconds."""
    paths = [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]
    return {str(path): path.stat().st_mtime_ns for path in paths}


def read_parquet_row_counts(df: DataFrame, folder: str) -> Counter:
    """Read ``folder`` as plain Parquet with the schema of ``df`` and count occurrences of each row."""
    return row_counts(
        df.sparkSession.read.schema(df.schema).parquet(folder), *df.columns
    )


def connect_duckdb(snapshot_path: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each snapshot table registered as a view."""
    connection = duckdb.connect()
    for table_path in snapshot_path.glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    columns_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in columns_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for column in columns_floats_last:
        actual_values = actual[column.name]
        expected_values = expected[column.name]
        if pa.types.is_floating(column.type):
            assert (
                actual_values.is_null().to_pylist()
                == expected_values.is_null().to_pylist()
            ), column.name
            assert actual_values.drop_null().to_pylist() == pytest.approx(
                expected_values.drop_null().to_pylist(), rel=1e-9
            ), column.name
        else:
            assert actual_values.to_pylist() == expected_values.to_pylist(), column.name


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
