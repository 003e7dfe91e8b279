"""Strict parsing of numbers and dates from strings. Malformed input yields null, never an error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ages use a fixed reference date to keep training and later scoring consistent.
AS_OF_DATE = date(2020, 1, 1)

# Stricter than Spark's casts, which also accept "NaN", "1e3", "4d", "2016" and timestamps.
DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def plain_decimal(text: Column) -> Column:
    """Parse a decimal such as ``3`` or ``-4.5``, allowing leading and trailing spaces."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_calendar_date(text: Column) -> Column:
    """Parse a string that contains only a valid date, such as ``2016-01-05`` or ``2016-1-5``."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def days_since(day: Column, as_of: date = AS_OF_DATE) -> Column:
    """Count the days from a date or date string to ``as_of``; negative for later dates."""
    return F.datediff(
        F.lit(as_of.isoformat()).cast("date"), parse_calendar_date(day.cast("string"))
    )
