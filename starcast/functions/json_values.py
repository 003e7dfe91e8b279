"""Typed accessors for JSON values in variant columns. A type mismatch yields null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.text import parse_calendar_date, plain_decimal


def is_missing(value: Column) -> Column:
    """Check whether the field is absent or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_text(value: Column) -> Column:
    """Extract a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Parse a JSON number or a plain decimal string as a finite double."""
    value_type = F.schema_of_variant(value)
    number = F.when(
        value_type == "STRING", plain_decimal(value.try_cast("string"))
    ).when(value_type != "BOOLEAN", value.try_cast("double"))
    return F.when(F.abs(number) < math.inf, number)


def json_date(value: Column) -> Column:
    """Parse a JSON string that contains only a valid date."""
    return parse_calendar_date(json_text(value))


def json_counts(value: Column) -> Column:
    """Convert a JSON object to a map of counts. Values that are not JSON integers become null."""
    return F.transform_values(
        value.try_cast("map<string,variant>"),
        lambda _, entry: F.when(
            F.schema_of_variant(entry) == "BIGINT", entry.try_cast("bigint")
        ),
    )


def json_counts_lenient(value: Column) -> Column:
    """Like ``json_counts``, but accept any integral value, including numeric strings."""

    def to_integer(number: Column) -> Column:
        return F.when(number % 1 == 0, number.try_cast("bigint"))

    entries = value.try_cast("map<string,variant>")
    return F.transform_values(entries, lambda _, entry: to_integer(json_number(entry)))


def json_text_map(value: Column) -> Column:
    """Convert a JSON object to a map of strings. Non-string values are kept as JSON text."""
    return value.try_cast("map<string,string>")


def json_text_list(value: Column) -> Column:
    """Convert a JSON array to an array of strings."""
    return value.try_cast("array<string>")
