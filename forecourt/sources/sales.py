"""A storage-independent interface for incremental reads of the operational sales table."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.schemas import SALES_COLUMNS


class LowerBound(NamedTuple):
    """The lower bound of a date id range. Bounds sort by date id, with inclusive before exclusive.

    Date ids are compared as strings, by code point, so they must be fixed-width to sort chronologically.
    Rows with a null date id fall outside every range and are never loaded.
    """

    date_id: str
    exclusive: bool = False

    @classmethod
    def above(cls, watermark: str | None) -> LowerBound:
        """Return an exclusive bound at ``watermark``, or a bound covering all date ids if it is None."""
        return cls("") if watermark is None else cls(watermark, exclusive=True)

    def __str__(self) -> str:
        return (
            f"date ids {'above' if self.exclusive else 'starting at'} {self.date_id!r}"
        )

    def reached(self) -> Column:
        """Return a predicate matching rows in the range."""
        date_id = col("date_id")
        return date_id > self.date_id if self.exclusive else date_id >= self.date_id

    def not_reached(self) -> Column:
        """Return a predicate matching rows outside the range, including those with a null date id."""
        return col("date_id").isNull() | ~self.reached()


class SalesSource(Protocol):
    """A sales table that can be read by date id range."""

    def greatest_date_id(self, start: LowerBound) -> str | None:
        """Return the maximum date id from ``start`` onward, or None if the range is empty."""

    def date_ids(self) -> DataFrame:
        """Return the distinct non-null ``date_id`` values, computed at the source."""

    def rows(self, start: LowerBound, max_date_id: str | None = None) -> DataFrame:
        """Return the sales from ``start`` onward, up to and including ``max_date_id`` if given."""


class DataFrameSource:
    """A :class:`SalesSource` backed by a DataFrame. Both bounds are pushed down to its scan."""

    def __init__(self, sales_df: DataFrame):
        self._sales = sales_df.select(SALES_COLUMNS)

    def greatest_date_id(self, start: LowerBound) -> str | None:
        """Return the maximum date id from ``start`` onward. The filter lets the scan skip files of older sales."""
        return self.rows(start).agg(F.max("date_id")).first()[0]

    def date_ids(self) -> DataFrame:
        """Return the distinct non-null ``date_id`` values, reading only that column."""
        return self._sales.select("date_id").dropna().distinct()

    def rows(self, start: LowerBound, max_date_id: str | None = None) -> DataFrame:
        """Return the sales from ``start`` onward, up to and including ``max_date_id`` if given."""
        df = self._sales.filter(start.reached())
        return df if max_date_id is None else df.filter(col("date_id") <= max_date_id)
