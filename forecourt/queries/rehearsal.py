"""Stage snapshot data as job input: a warehouse, a CSV inbox, a stream or a database."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, sha2, struct

from forecourt.runtime import files
from forecourt.runtime.scratch import new_scratch_path
from forecourt.schemas import Dimension
from forecourt.sources.csv_files import FILE_NAMES_TABLE
from forecourt.sources.database import SalesDatabase
from forecourt.sources.snapshot import Snapshot
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import read_parquet_stream

MICRO_BATCHES = 3
LINES_PER_PART = 50_000

# More connections only add contention in an embedded database.
_DATABASE_CONNECTIONS = 2
# String columns use CLOB to avoid a length limit, except where the database has to compare them.
_DATABASE_DDL = [
    f"""CREATE TABLE {Snapshot.SALES_TABLE} (
        branch_id CLOB, dealer_id CLOB, model_id CLOB, revenue BIGINT, units_sold BIGINT, date_id VARCHAR(32672),
        sale_day INT, sale_month INT, sale_year INT, branch_name CLOB, dealer_name CLOB)""",
    f"CREATE TABLE {Snapshot.CONTROL_TABLE} (last_load CLOB)",
]


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in scratch space with a unique schema prefix."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark), f"rehearsal_{uuid4().hex[:12]}_"
    )
    warehouse.set_up()
    return warehouse


def restore_warehouse(
    snapshot: Snapshot,
    bronze: bool = False,
    dimensions: Sequence[Dimension] = (),
    fact: bool = False,
) -> Warehouse:
    """Create a scratch warehouse seeded with the selected snapshot tables. Their files are referenced, not copied."""
    warehouse = create_scratch_warehouse(snapshot.spark)
    if bronze:
        warehouse.bronze.adopt(snapshot.path(snapshot.BRONZE_TABLE))
        warehouse.advance_watermark(snapshot.watermark())
    for dimension in dimensions:
        warehouse.dimension(dimension).adopt(
            snapshot.path(snapshot.dimension_table(dimension))
        )
    if fact:
        warehouse.fact.adopt(snapshot.path(snapshot.FACT_TABLE))
    return warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from persisted state only, simulating a process restart."""
    return Warehouse(warehouse.spark, warehouse.root, warehouse.schema_prefix)


def create_csv_inbox(lines: DataFrame, lines_per_part: int = LINES_PER_PART) -> str:
    """Write archived lines to a directory of CSV files, splitting large files into parts.

    File names can be arbitrary strings, so partition directories use a hash of the name.
    """
    partition_cols = ["file_name", "part"]
    parts = lines.withColumn("part", expr(f"line_no div {lines_per_part}"))
    # Repeat the file's header in every part after the first.
    headers = (
        parts.groupBy(partition_cols)
        .agg(F.min(struct("line_no", "line_text")).alias("first_line"))
        .withColumn("header", F.min("first_line").over(Window.partitionBy("file_name")))
        .filter(col("first_line") != col("header"))
        .select(*partition_cols, "header.*")
    )
    inbox = new_scratch_path(lines.sparkSession)
    name_hash = sha2("file_name", 256)
    partitioned_lines = (
        parts.unionByName(headers)
        .repartition(*partition_cols)
        .withColumn("file_name", name_hash)
    )
    sorted_lines = partitioned_lines.sortWithinPartitions(
        *partition_cols, "line_no"
    ).drop("line_no")
    sorted_lines.write.partitionBy(partition_cols).option("maxRecordsPerFile", 0).text(
        inbox
    )
    name_map = (
        lines.select("file_name")
        .distinct()
        .select(name_hash, "file_name")
        .toDF("file_name", "full_name")
    )
    name_map.write.parquet(f"{inbox}/{FILE_NAMES_TABLE}")
    return inbox


def files_per_batch(file_count: int) -> int:
    """Return the number of files per trigger that yields about ``MICRO_BATCHES`` micro-batches."""
    return max(math.ceil(file_count / MICRO_BATCHES), 1)


def read_sales_stream(snapshot: Snapshot) -> DataFrame:
    """Read the full operational sales table as a file stream in several micro-batches."""
    return _read_as_stream(snapshot.sales(), snapshot.path(snapshot.SALES_TABLE))


def read_bronze_stream(snapshot: Snapshot) -> DataFrame:
    """Read the full bronze table as a file stream in several micro-batches."""
    return _read_as_stream(snapshot.bronze(), snapshot.path(snapshot.BRONZE_TABLE))


def _read_as_stream(df: DataFrame, path: str) -> DataFrame:
    """Stream a table in place, or from a split scratch copy if it has fewer than ``MICRO_BATCHES`` files."""
    spark = df.sparkSession
    file_count = len(df.inputFiles())
    if file_count < MICRO_BATCHES:
        path = new_scratch_path(spark)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / MICRO_BATCHES)
        ).parquet(path)
        file_count = len(files.glob_paths(spark, f"{path}/*.parquet"))
    return read_parquet_stream(spark, path, df.schema, files_per_batch(file_count))


@contextmanager
def embedded_database(
    sales: DataFrame, watermarks: DataFrame
) -> Iterator[SalesDatabase]:
    """Yield an in-memory Derby database (bundled with Spark) holding both tables, and drop it on exit.

    It opens no port and is only visible to tasks in the same JVM, so it requires local mode. On a cluster,
    pass the URL of an external database to :class:`~forecourt.sources.database.SalesDatabase` instead.
    """
    spark = sales.sparkSession
    url = f"jdbc:derby:memory:{uuid4().hex}"
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connect = spark._jvm.java.sql.DriverManager.getConnection
    with closing(connect(f"{url};create=true")) as connection:
        for statement in _DATABASE_DDL:
            connection.createStatement().execute(statement)
    try:
        database = SalesDatabase(
            spark, url, Snapshot.SALES_TABLE, readers=_DATABASE_CONNECTIONS
        )
        database.append(sales.filter(isnotnull("date_id")))
        # Spark binds null strings as CLOB, which Derby rejects for VARCHAR. Omit the column so it defaults to null.
        sales.filter(isnull("date_id")).drop("date_id").write.jdbc(
            url, database.table, mode="append"
        )
        watermarks.write.jdbc(url, Snapshot.CONTROL_TABLE, mode="append")
        yield database
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")
