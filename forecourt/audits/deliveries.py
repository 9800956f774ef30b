"""Pre-landing checks for delivered CSV files. Input columns are ``file_name, line_no, line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    lit,
    replace,
    size,
    sort_array,
    split,
    transform,
)

from forecourt.functions.csv import without_carriage_return
from forecourt.functions.text import ascii_lower
from forecourt.operators.joins import lookup
from forecourt.runtime.scratch import materialise
from forecourt.schemas import CSV_HEADER
from forecourt.sources.csv_files import compute_file_fingerprints, get_file_headers


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns in each file's header."""
    header = ascii_lower(
        replace(without_carriage_return(col("header")), lit('"'), lit(""))
    )
    expected = lit([name.lower() for name in CSV_HEADER])
    names = col("names")
    unexpected = F.filter(names, lambda name: ~array_contains(expected, name))
    positions = array_remove(
        transform(expected, lambda name: array_position(names, name)), 0
    )
    return (
        get_file_headers(lines)
        .withColumn("names", split(header, ","))
        .select(
            "file_name",
            size(names).alias("field_count"),
            array_join(array_except(expected, names), ",").alias("missing_names"),
            array_join(unexpected, ",").alias("extra_names"),
            (positions != sort_array(positions)).alias("reordered"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the first file, by name, with the same header and data lines, ignoring line order."""
    fingerprints = materialise(compute_file_fingerprints(lines))
    first_files = fingerprints.groupBy("fingerprint").agg(
        F.min("file_name").alias("first_file")
    )
    return lookup(fingerprints, first_files, "fingerprint").select(
        "file_name",
        "data_lines",
        "first_file",
        (col("first_file") != col("file_name")).alias("is_repeat"),
    )
