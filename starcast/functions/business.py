"""Column expressions that extract business and check-in fields, with defaults for missing data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.text import plain_decimal

# Attribute key for the price range (1 to 4), and the default used when it is missing.
PRICE_ATTRIBUTE = "RestaurantsPriceRange2"
DEFAULT_PRICE = 2.5


def price_text(attributes: Column) -> Column:
    """Return the raw price range string from the attribute map."""
    return F.try_element_at(attributes, F.lit(PRICE_ATTRIBUTE))


def price_range(attributes: Column, default: float = DEFAULT_PRICE) -> Column:
    """Parse the price range as a number, using ``default`` if it is missing or malformed."""
    return F.coalesce(plain_decimal(price_text(attributes)), F.lit(default))


def coordinate(degrees: Column) -> Column:
    """Cast a latitude or longitude to double, replacing null with 0."""
    return F.coalesce(degrees.cast("double"), F.lit(0.0))


def checkin_total(time_slots: Column) -> Column:
    """Sum a record's check-in counts, returning 0 if it has none."""
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        F.map_values(time_slots), zero, lambda acc, n: acc + F.coalesce(n, zero)
    )
    return F.coalesce(total, zero)
