"""Date expressions over a sale's year, month and day columns, which may not form a valid date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    last_day,
    lit,
    make_date,
    quarter,
    trunc,
    when,
)


def has_month() -> Column:
    """Check that the sale has a non-null year and a month between 1 and 12."""
    return col("sale_year").isNotNull() & col("sale_month").between(1, 12)


def has_calendar_month() -> Column:
    """Check that the sale has a year between 1 and 9999 and a month between 1 and 12."""
    return col("sale_year").between(1, 9999) & col("sale_month").between(1, 12)


def sale_date() -> Column:
    """Return the sale date, or null for an invalid date such as 30 February. Never raises."""
    first_of_month = make_date(
        when(has_calendar_month(), col("sale_year")), "sale_month", lit(1)
    )
    day = col("sale_day")
    valid_day = when(day.between(1, dayofmonth(last_day(first_of_month))), day)
    return date_add(first_of_month, valid_day - 1)


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def quarter_number(date: Column | str) -> Column:
    """Return the number of quarters from the start of year 0 to ``date``."""
    return F.year(date) * 4 + quarter(date) - 1


def month_number(year: int, month: int) -> int:
    """Return the number of months since January of year 0, so month differences are a simple subtraction."""
    return year * 12 + month - 1


def sale_month_number() -> Column:
    """Return the :func:`month_number` of a sale."""
    return col("sale_year").cast("long") * 12 + col("sale_month") - 1
