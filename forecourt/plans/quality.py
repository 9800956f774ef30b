"""Data quality gate: validate sales against a set of rules and split them into passed and failed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count_if,
    isnull,
    split,
    when,
)
from pyspark.sql.types import ArrayType

from forecourt.functions.dates import sale_date
from forecourt.functions.sales import row_count
from forecourt.functions.text import null_if_empty
from forecourt.operators.merge import union_by_name
from forecourt.runtime import files
from forecourt.runtime.session import session_settings
from forecourt.schemas import ID_COLUMNS, MEASURES, SALES_SCHEMA, TEXT, build_schema
from forecourt.sources.layers import new_write_folder
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse

# Allow more concurrent writers than output partitions; otherwise each task buffers its rows to sort them by partition.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_quality_rules() -> dict[str, Column]:
    """Return a mapping of rule name to failure condition."""
    return {
        "missing_id": _any_column_matches(ID_COLUMNS, _is_blank),
        "padded_id": _any_column_matches(
            ID_COLUMNS, lambda text: text.startswith(" ") | text.endswith(" ")
        ),
        "missing_name": _any_column_matches(["branch_name", "dealer_name"], _is_blank),
        "missing_measure": _any_column_matches(MEASURES, isnull),
        "zero_units": col("units_sold") == 0,
        "bad_date": sale_date().isNull(),
    }


def passed_sales(warehouse: Warehouse) -> Table:
    """Return the table of sales that passed every rule in the latest quality gate run."""
    return warehouse.table("quality", "passed_sales", SALES_SCHEMA)


def failed_sales(warehouse: Warehouse) -> Table:
    """Return the table of sales that failed at least one rule, with their ``failed_rules``."""
    return warehouse.table(
        "quality",
        "failed_sales",
        build_schema(SALES_SCHEMA, failed_rules=ArrayType(TEXT)),
    )


def apply_quality_gate(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Split ``sales`` into :func:`passed_sales` and :func:`failed_sales` in one scan, without a shuffle or a sort.

    Returns failed and passed counts of the written rows for each rule, plus an overall ``any`` row.
    """
    rules = get_quality_rules()
    failed_rule_names = concat_ws(
        ",", *[when(condition, name) for name, condition in rules.items()]
    )
    validated = sales.withColumn(
        "failed_rules", split(null_if_empty(failed_rule_names), ",")
    )
    output_dir = new_write_folder(f"{warehouse.root}/quality/judged_sales")
    with session_settings(validated.sparkSession, _UNSORTED_WRITE_CONF):
        validated.withColumn("passed", isnull("failed_rules")).write.partitionBy(
            "passed"
        ).parquet(output_dir)

    tables_by_path = {
        f"{output_dir}/passed=true": passed_sales(warehouse),
        f"{output_dir}/passed=false": failed_sales(warehouse),
    }
    warehouse.store.publish(
        *[
            table.made_of(files.glob_paths(warehouse.spark, path))
            for path, table in tables_by_path.items()
        ]
    )

    failure_counts = {
        name: count_if(array_contains("failed_rules", name)) for name in rules
    }
    failure_counts["any"] = F.count("failed_rules")
    return (
        union_by_name(table.read() for table in tables_by_path.values())
        .agg(
            row_count(), *[count.alias(name) for name, count in failure_counts.items()]
        )
        .unpivot("row_count", list(failure_counts), "rule_name", "failed_rows")
        .select(
            "rule_name",
            "failed_rows",
            (col("row_count") - col("failed_rows")).alias("passed_rows"),
        )
    )


def _any_column_matches(
    columns: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    return reduce(or_, [predicate(col(name)) for name in columns])


def _is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")
