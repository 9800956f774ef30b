"""Reads CSV deliveries as numbered lines, each tagged with its file's header layout.

A delivery is either a single file or a ``file_name=NAME`` folder of part files that each start with a header,
as written by distributed exporters. Large files are read in parallel splits. As usual in Spark, files
whose names start with a dot or an underscore are ignored. Names that are not valid folder names, such as
very long ones, can be stored in a ``_file_names`` Parquet lookup table next to the deliveries,
which maps ``file_name`` to ``full_name``.

Numbered lines have the columns ``file_name``, ``line_no``, ``line_text``, ``is_header`` and ``layout``
(see :func:`~forecourt.functions.csv.header_layout`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    instr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substr,
    substring_index,
    to_json,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from forecourt.functions.csv import header_layout, without_carriage_return
from forecourt.functions.sales import checksum, row_count
from forecourt.functions.text import null_if_empty
from forecourt.operators.joins import lookup, materialize_for_size_estimate
from forecourt.runtime import files
from forecourt.runtime.session import session_settings

FILE_NAMES_TABLE = "_file_names"

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@contextmanager
def open_csv_files(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the numbered lines of the file or folder of deliveries at ``path``, valid only inside the context.

    Line numbering requires two scans with identical file splits. Spark sizes splits by the cores currently
    available, so the minimum partition count is pinned in case executors are added or removed.
    """
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_MIN_PARTITIONS_KEY: min_partitions}):
        yield add_line_numbers(scan_text(spark.read, path), path)


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read raw lines with their file path and split offset. Carriage returns are preserved."""
    return (
        reader.option("recursiveFileLookup", "true")
        .text(path, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
    )


def add_line_numbers(raw_df: DataFrame, path: str) -> DataFrame:
    """Add line numbers and header layouts to the :func:`scan_text` output for ``path``, without sorting the lines.

    Each split is read sequentially by one task, so consecutive row ids map to consecutive lines, even on
    task retries. One summary row per split is therefore enough to determine the split's line offset in its
    delivery and which header applies.
    """
    lines_df = raw_df.withColumn("row_id", monotonically_increasing_id())
    is_first_split = col("split_start") == 0
    preceding_splits_window = (
        Window.partitionBy("file_name")
        .orderBy("path", "split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header = F.max(when(is_first_split, col("first_line"))).over(
        Window.partitionBy("file_name", "path")
    )
    splits_df = (
        lines_df.groupBy("path", "split_start")
        .agg(
            row_count(),
            F.min("row_id").alias("first_id"),
            min_by("line_text", "row_id").alias("first_line"),
        )
        .withColumn(
            "file_name",
            _extract_delivery_name(
                col("path"), files.qualify_path(raw_df.sparkSession, path)
            ),
        )
        .withColumns(
            {
                "lines_before": F.sum("row_count").over(preceding_splits_window),
                "header": header,
            }
        )
        .withColumn("layout", header_layout(col("header")))
        .transform(_resolve_full_file_names, path)
        .select(
            "path", "split_start", "file_name", "first_id", "lines_before", "layout"
        )
    )
    index_in_split = col("row_id") - col("first_id")
    return lookup(
        lines_df, materialize_for_size_estimate(splits_df), ["path", "split_start"]
    ).select(
        "file_name",
        (coalesce("lines_before", lit(0)) + index_in_split + 1).alias("line_no"),
        "line_text",
        (is_first_split & (index_in_split == 0)).alias("is_header"),
        "layout",
    )


def get_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's lowest-numbered line as ``file_name``, ``header_no`` and ``header``.

    A leading byte-order mark (BOM) is stripped, as it is when Spark reads the file directly.
    """
    header = regexp_replace(min_by("line_text", "line_no"), "^\ufeff", "")
    return lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"), header.alias("header")
    )


def compute_file_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Return the ``data_lines`` count and a content ``fingerprint`` for each ``file_name``.

    Files have the same fingerprint if they have the same header and the same non-empty lines, counting
    duplicates but ignoring order. It is built from a checksum, so no file has to be sorted or collected.
    """
    header = min_by("text", "line_no")
    data_lines = (count("text") - header.isNotNull().cast("int")).alias("data_lines")
    content = struct(
        header.alias("header"),
        data_lines,
        checksum("text", where=isnotnull("text")).alias("sum"),
    )
    normalized_df = lines_df.withColumn(
        "text", null_if_empty(without_carriage_return(col("line_text")))
    )
    return normalized_df.groupBy("file_name").agg(
        data_lines, sha2(to_json(content), 256).alias("fingerprint")
    )


def from_line_table(lines_df: DataFrame) -> DataFrame:
    """Add header flags and layouts to deliveries archived as rows of ``file_name``, ``line_no`` and ``line_text``."""
    headers_df = get_file_headers(lines_df).select(
        "file_name", "header_no", header_layout(col("header")).alias("layout")
    )
    return lookup(
        lines_df, materialize_for_size_estimate(headers_df), "file_name"
    ).select(
        "file_name",
        "line_no",
        "line_text",
        (col("line_no") == col("header_no")).alias("is_header"),
        "layout",
    )


def _resolve_full_file_names(splits: DataFrame, path: str) -> DataFrame:
    spark = splits.sparkSession
    table_path = f"{path}/{FILE_NAMES_TABLE}"
    if not files.exists(spark, table_path):
        return splits
    names_df = spark.read.schema("file_name string, full_name string").parquet(
        f"{table_path}/*.parquet"
    )
    return splits.join(names_df, "file_name", "left").withColumn(
        "file_name", coalesce("full_name", "file_name")
    )


def _extract_delivery_name(uri: Column, root: str) -> Column:
    """Extract NAME from a ``file_name=NAME`` folder. Fall back to the path relative to ``root``, then the base name."""
    path = _percent_decode(uri)
    prefix = f"/{files.strip_scheme(root)}/"
    position = instr(path, prefix)
    rel_path = when(position > 0, substr(path, position + len(prefix))).otherwise(
        substring_index(path, "/", -1)
    )
    partition_value = _percent_decode(
        regexp_extract(path, "/file_name=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/", 1)
    )
    return when(path.rlike("/file_name=[^/]*/"), partition_value).otherwise(rel_path)


def _percent_decode(text: Column) -> Column:
    """Percent-decode a path, preserving plus signs that form decoding would turn into spaces."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
