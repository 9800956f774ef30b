"""Column expressions for parsing delivered CSV lines.

Spark's CSV reader applies one column order to all files in a scan and does not report the line numbers of
malformed records. Each delivered file has its own header, and rejected records are returned to the sender
with their line numbers, so lines are read as text and parsed with these expressions.

CSV dialect: fields are comma-delimited and optionally double-quoted. Inside quotes, a backslash
escapes a quote or a backslash. Multiline records are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType

from forecourt.functions.text import ascii_lower
from forecourt.schemas import CSV_MAPPING

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'
_ESCAPE_PATTERN = r'\\(["\\])'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def without_carriage_return(line: Column) -> Column:
    """Strip a single trailing carriage return."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, unescaped fields. Lines without quotes skip regex parsing."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = substr(field, lit(2), length(field) - 2)
    unescaped = when(
        field.contains("\\"), regexp_replace(unquoted, _ESCAPE_PATTERN, "$1")
    ).otherwise(unquoted)
    return when(is_quoted, unescaped).otherwise(field)


def strict_integer(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as an integer, returning null for non-numeric text, decimals, exponents and overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)


def header_layout(header: Column) -> Column:
    """Parse a header into a struct that describes the file's column layout.

    ``field_count`` is the number of fields. ``positions`` holds the zero-based index of each mapped column,
    in ``CSV_MAPPING`` order. ``is_valid`` is true if each mapped column appears exactly once, ignoring case.
    """
    names = transform(split_fields(without_carriage_return(header)), ascii_lower)
    expected = lit([name.lower() for name in CSV_MAPPING])
    mapped_names = F.filter(names, lambda name: array_contains(expected, name))
    return struct(
        size(names).alias("field_count"),
        transform(
            expected, lambda name: (array_position(names, name) - 1).cast("int")
        ).alias("positions"),
        (sort_array(mapped_names) == sort_array(expected)).alias("is_valid"),
    )
