"""Text normalisation that is independent of locale and Unicode version."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalised(text: Column | str) -> Column:
    """Lowercase ASCII letters, trim, and collapse repeated spaces. Return null if the result is empty."""
    return null_if_empty(regexp_replace(trim(ascii_lower(text)), " {2,}", " "))


def embedded_number(text: Column) -> Column:
    """Parse the concatenated ASCII digits of ``text`` as an integer. Return null unless there are 1 to 18 digits."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(length(digits) <= 18, digits).try_cast("long")
