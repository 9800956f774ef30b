"""Registers warehouse tables as external tables in the session catalog for SQL access."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession


def quote_identifier(name: str) -> str:
    """Quote ``name`` for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ExternalTable:
    """An external table definition over existing Parquet data: a single folder, or one per partition."""

    schema: str
    name: str
    columns: str
    partition_by: Sequence[str]
    root: str
    folders: Sequence[str]

    def sql_name(self, suffix: str = "") -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{quote_identifier(self.schema)}.{quote_identifier(self.name + suffix)}"

    @property
    def comment(self) -> str:
        """The table comment, containing a hash of this definition so that up-to-date entries can be skipped."""
        return f"forecourt {hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} LOCATION {_quote_literal(location)}"
    )


def register(spark: SparkSession, tables: Sequence[ExternalTable]) -> None:
    """Create or replace the catalog entries that do not match the given definitions.

    New entries are created under staging names, and all old entries are dropped before any new one is
    renamed into place. A table may be briefly missing, but readers never see a partially built table or
    a mix of old and new versions of the tables in one call.
    """
    stale_tables = [table for table in tables if not _is_current(spark, table)]
    for table in stale_tables:
        _create_table(spark, table, table.sql_name("__next"))
    for table in stale_tables:
        _drop_catalog_entry(spark, table.sql_name())
    for table in stale_tables:
        spark.sql(
            f"ALTER TABLE {table.sql_name('__next')} RENAME TO {table.sql_name()}"
        )


def try_alter_table(
    spark: SparkSession, old: ExternalTable, new: ExternalTable
) -> bool:
    """Alter ``old`` in place to match ``new`` if a single statement can make the change. Return True if altered.

    Only changing the location and adding partitions qualify. The table stays readable and keeps its grants.
    """
    keeps_partitions = not new.partition_by or set(old.folders) <= set(new.folders)
    if (
        replace(old, folders=new.folders) != new
        or not keeps_partitions
        or not _is_current(spark, old)
    ):
        return False
    if new.partition_by:
        _add_partitions(
            spark,
            new.sql_name(),
            set(new.folders) - set(old.folders),
            len(new.partition_by),
        )
    else:
        spark.sql(
            f"ALTER TABLE {new.sql_name()} SET LOCATION {_quote_literal(new.folders[0])}"
        )
    spark.sql(
        f"ALTER TABLE {new.sql_name()} SET TBLPROPERTIES ('comment' = {_quote_literal(new.comment)})"
    )
    return True


def _is_current(spark: SparkSession, table: ExternalTable) -> bool:
    name = table.sql_name()
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description == table.comment
    )


def _drop_catalog_entry(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Reject other types, since dropping a managed table deletes its files."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; give the warehouse another schema prefix."
        )
    spark.sql(f"DROP TABLE {name}")


def _create_table(spark: SparkSession, table: ExternalTable, name: str) -> None:
    _drop_catalog_entry(spark, name)
    create_sql = f"CREATE TABLE {name} ({table.columns}) USING parquet COMMENT {_quote_literal(table.comment)}"
    if not table.partition_by:
        spark.sql(f"{create_sql} LOCATION {_quote_literal(table.folders[0])}")
        return
    spark.sql(
        f"{create_sql} PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION {_quote_literal(table.root)}"
    )
    _add_partitions(spark, name, table.folders, len(table.partition_by))


def _add_partitions(
    spark: SparkSession, name: str, folders: Collection[str], partition_depth: int
) -> None:
    if folders:
        partition_clauses = " ".join(
            _partition_clause(folder, partition_depth) for folder in folders
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")


def _partition_clause(folder: str, partition_depth: int) -> str:
    partition_values = (
        segment.split("=", 1) for segment in folder.split("/")[-partition_depth:]
    )
    partition_spec = ", ".join(
        f"{column} = {_quote_literal(value)}" for column, value in partition_values
    )
    return f"PARTITION ({partition_spec}) LOCATION {_quote_literal(folder)}"
