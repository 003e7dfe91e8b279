"""Min-max scaling that preserves nulls and does not clip.

Spark ML's MinMaxScaler differs in two ways: it requires vectors, which cannot hold nulls, and it
maps a constant feature to 0.5 regardless of its value at scoring time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Scaler:
    """Min-max scaler with each feature's training range; both bounds are None if it had no values."""

    ranges: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def from_table(cls, ranges: DataFrame) -> Scaler:
        """Build a scaler from one row per feature: ``feature``, ``min_value`` and ``max_value``."""
        rows = ranges.select("feature", "min_value", "max_value").collect()
        return cls({name: (low, high) for name, low, high in rows})

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the feature columns of ``df`` in double precision, leaving the others unchanged."""
        return df.selectExpr(*map(self._scaled, df.columns))

    def _scaled(self, name: str) -> str:
        if name not in self.ranges:
            return name
        low, high = self.ranges[name]
        if low is None:
            return f"double(NULL) AS {name}"
        return f"(double({name}) - double('{low!r}')) / double('{high - low or 1.0!r}') AS {name}"
