"""Landing layer: parse incoming CSV lines into typed source table rows and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    get,
    isnotnull,
    isnull,
    size,
    when,
)

from forecourt.functions.csv import (
    split_fields,
    strict_integer,
    without_carriage_return,
)
from forecourt.functions.text import null_if_empty
from forecourt.operators.joins import lookup, materialize_for_size_estimate
from forecourt.runtime import files
from forecourt.runtime.scratch import materialise
from forecourt.schemas import (
    CSV_MAPPING,
    DELIVERIES_SCHEMA,
    SALES_SCHEMA,
    SALES_COLUMNS,
    TEXT,
)
from forecourt.sources.csv_files import compute_file_fingerprints, open_csv_files
from forecourt.sources.database import SalesDatabase
from forecourt.sources.layers import new_write_folder
from forecourt.sources.tables import LoadMarker, Table, TableVersion
from forecourt.sources.warehouse import Warehouse

HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"
_NUMERIC_COLUMNS = {
    name: column
    for name, column in CSV_MAPPING.items()
    if SALES_SCHEMA[column].dataType != TEXT
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines from :mod:`forecourt.sources.csv_files`. Empty data lines are skipped.

    Adds the typed sales columns, ``outcome`` and ``reason``. The reason is null for a valid line; otherwise
    it is the first failed check of ``header`` (a mapped column is missing or duplicated), ``field_count``
    and ``number``. For ``number``, ``bad_field`` names the first field that is not an in-range integer.
    ``line_text`` is kept only for invalid lines. Header lines stay in the result so that files
    without data are also validated.
    """
    tokenized = (
        lines.filter(col("is_header") | ~col("line_text").isin("", "\r"))
        .withColumn("fields", without_carriage_return(col("line_text")))
        .withColumn("fields", split_fields(col("fields")))
    )
    positions = col("layout.positions")
    field_exprs = {
        column: null_if_empty(get("fields", positions[i]))
        for i, column in enumerate(CSV_MAPPING.values())
    }
    untyped = tokenized.withColumns(field_exprs).withColumnsRenamed(
        {column: f"{column}_text" for column in _NUMERIC_COLUMNS.values()}
    )
    typed = untyped.withColumns(
        {
            column: strict_integer(col(f"{column}_text"), SALES_SCHEMA[column].dataType)
            for column in _NUMERIC_COLUMNS.values()
        }
    )
    first_invalid_field = coalesce(
        *[
            when(isnull(column) & isnotnull(f"{column}_text"), name)
            for name, column in _NUMERIC_COLUMNS.items()
        ]
    )
    reason = (
        when(~col("layout.is_valid"), "header")
        .when(col("is_header"), None)
        .when(size("fields") != col("layout.field_count"), "field_count")
        .when(isnotnull("bad_field"), "number")
    )
    validated = typed.withColumn("bad_field", first_invalid_field).withColumn(
        "reason", reason
    )
    return validated.select(
        "file_name",
        "line_no",
        when(col("is_header"), HEADER)
        .when(isnull("reason"), ACCEPTED)
        .otherwise(REJECTED)
        .alias("outcome"),
        "reason",
        when(col("reason") == "number", col("bad_field")).alias("bad_field"),
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
        *SALES_COLUMNS,
    )


def summarize_file_validation(validated: DataFrame) -> DataFrame:
    """Return ``data_lines``, ``bad_lines`` and ``is_clean`` per file. ``is_clean`` also requires a valid header."""
    return validated.groupBy("file_name").agg(
        count_if(col("outcome") != HEADER).alias("data_lines"),
        count_if(col("outcome") == REJECTED).alias("bad_lines"),
        every(isnull("reason")).alias("is_clean"),
    )


def land_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    target: Table | SalesDatabase,
    all_or_nothing: bool = False,
    mark: LoadMarker | None = None,
    record: Callable[[DataFrame], TableVersion] | None = None,
) -> DataFrame:
    """Append valid ``lines`` to ``target``, quarantine invalid ones, and return :func:`summarize_file_validation`.

    Each line is parsed once and written once, partitioned by outcome. The partitions are then published
    atomically to the target and quarantine tables, along with the table version that ``record`` builds from
    the summary. With ``all_or_nothing``, a file with any validation error adds no rows to ``target``.
    """
    spark = warehouse.spark
    output_dir = new_write_folder(f"{warehouse.root}/landing/checked_lines")
    validated = validate_lines(lines)
    validated.write.partitionBy("outcome").parquet(output_dir)
    validated = spark.read.schema(validated.schema).parquet(output_dir)
    file_summary = summarize_file_validation(validated)
    sales = validated.filter(col("outcome") == ACCEPTED)
    if all_or_nothing:
        file_summary = materialize_for_size_estimate(file_summary)
        sales = lookup(
            sales,
            file_summary.filter("is_clean").select("file_name"),
            "file_name",
            how="left_semi",
        )

    quarantine_version = warehouse.quarantine.extended_by(
        files.glob_paths(spark, f"{output_dir}/outcome={REJECTED}"), mark
    )
    extra_versions = [record(file_summary)] if record else []
    if isinstance(target, SalesDatabase):
        target.append(sales)
        warehouse.store.publish(quarantine_version, *extra_versions)
    else:
        accepted_paths = (
            target.write(sales)
            if all_or_nothing
            else files.glob_paths(spark, f"{output_dir}/outcome={ACCEPTED}")
        )
        warehouse.store.publish(
            target.extended_by(accepted_paths, mark),
            quarantine_version,
            *extra_versions,
        )
    return file_summary


def land_files(
    warehouse: Warehouse,
    path: str,
    target: Table | SalesDatabase,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Run :func:`land_lines` on the file at ``path``, or on all input files under that directory.

    Every call appends, even if the files were already ingested. Use :func:`land_new_files` for idempotent loads.
    """
    with open_csv_files(warehouse.spark, path) as lines:
        return land_lines(warehouse, lines, target, all_or_nothing)


def land_new_files(
    warehouse: Warehouse, path: str, target: Table, all_or_nothing: bool = False
) -> DataFrame:
    """Like :func:`land_files`, but skip files whose content was already ingested, regardless of file name.

    File fingerprints are committed together with the ingested rows, so the call is idempotent and rejected
    files are retried. If several new files have identical content, only the first by name is ingested.
    """
    deliveries = warehouse.table(
        "landing", f"{target.name}_deliveries", DELIVERIES_SCHEMA, appendable=True
    )
    with open_csv_files(warehouse.spark, path) as lines:
        # Drop repeated headers so the fingerprint does not depend on the number of part files.
        content = lines.filter(~col("is_header") | (col("line_no") == 1))
        unique_files = (
            compute_file_fingerprints(content)
            .groupBy("fingerprint")
            .agg(F.min("file_name").alias("file_name"))
        )
        new_files = materialise(
            unique_files.join(deliveries.read(), "fingerprint", "left_anti")
        )
        new_lines = lookup(
            lines, new_files.select("file_name"), "file_name", how="left_semi"
        )

        def stage_fingerprints(file_summary: DataFrame) -> TableVersion:
            ingested_files = (
                new_files.join(
                    file_summary.filter("is_clean"), "file_name", "left_semi"
                )
                if all_or_nothing
                else new_files
            )
            return deliveries.extended_by(deliveries.write(ingested_files))

        return land_lines(
            warehouse, new_lines, target, all_or_nothing, record=stage_fingerprints
        )
