"""Integer encoding of user and business ids, for models that join ratings many times."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.ratings import filter_labelled
from starcast.schema import PAIR_KEY
from starcast.session import map_concurrently
from starcast.storage import materialize_with_metrics

# An id with more ratings than this is a hot key: its ratings are never collected in one task.
BUSY_RATINGS = 1 << 15

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IdCodes:
    """A materialized id-to-``code`` lookup table per id column. Hot keys have negative codes.

    Attributes:
        with_busy: the columns that contain a hot key or a null id. A null id has a null code.
    """

    tables: Mapping[str, DataFrame]
    with_busy: frozenset[str]

    @classmethod
    def of(cls, ratings: DataFrame) -> IdCodes:
        """Assign a code to every user and business that has ratings."""

        def build_code_table(key: str) -> tuple[DataFrame, dict]:
            sign = f"CASE WHEN {key} IS NULL THEN NULL WHEN n > {BUSY_RATINGS} THEN -1 ELSE 1 END"
            code = F.expr(sign) * (1 + F.monotonically_increasing_id())
            counts = filter_labelled(ratings).groupBy(key).agg(F.expr("count(*) AS n"))
            return materialize_with_metrics(
                counts.select(key, code.alias("code")),
                n_busy="count_if(code IS NULL OR code < 0)",
            )

        tables, metrics = zip(
            *map_concurrently(ratings.sparkSession, build_code_table, PAIR_KEY)
        )
        skewed_columns = frozenset(
            key for key, key_metrics in zip(PAIR_KEY, metrics) if key_metrics["n_busy"]
        )
        return cls(dict(zip(PAIR_KEY, tables)), skewed_columns)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace user and business ids with their codes."""
        for key in PAIR_KEY:
            rows = (
                lookup_join(rows, self.tables[key], key)
                .drop(key)
                .withColumnRenamed("code", key)
            )
        return rows

    def decode(self, rows: DataFrame, key: str) -> DataFrame:
        """Replace the codes in column ``key`` with the original ids."""
        decoded = lookup_join(
            rows.withColumnRenamed(key, "code"), self.tables[key], "code"
        )
        return decoded.select(rows.columns)

    def per_id(
        self, rows: DataFrame, key: str, regular_fn: Transform, skewed_fn: Transform
    ) -> DataFrame:
        """Apply ``skewed_fn`` to rows with hot or null keys and ``regular_fn`` to the rest.

        The two transforms must be logically equivalent.
        """
        regular_df = regular_fn(rows.filter(f"{key} > 0"))
        if key not in self.with_busy:
            return regular_df
        return regular_df.unionByName(
            skewed_fn(rows.filter(f"{key} IS NULL OR {key} < 0"))
        )
