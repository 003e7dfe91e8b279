"""Keyed tables with upserts and per-delivery change tracking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.stored_table import StoredTable


class MergedTable:
    """A table with one record per ``key``. Merges retain previous values of ``tracked`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        tracked: Sequence[str] = (),
    ) -> None:
        self.stored = StoredTable(spark, path, key)
        self.tracked = tracked

    def start(self, records: DataFrame) -> None:
        """Initialize the table with ``records`` if it does not exist yet."""
        if not self.stored.exists():
            audit_columns = (
                "'start' AS delivery",
                "'kept' AS merge_action",
                *self._as_previous(),
            )
            self.stored.replace(records.selectExpr("*", *audit_columns))

    def merge(self, changes: DataFrame, delivery: str) -> None:
        """Upsert ``changes``, replacing matched records in full. Idempotent per ``delivery`` label."""
        key = self.stored.key
        records = self.stored.read_around(changes)
        previous_values = records.selectExpr(
            *key, "true AS known", *self._as_previous()
        )
        upserts = changes.join(previous_values, key, "left").selectExpr(
            *changes.columns,
            f"'{delivery}' AS delivery",
            "if(known, 'updated', 'inserted') AS merge_action",
            *(f"previous_{name}" for name in self.tracked),
        )
        self.stored.add(upserts, delivery)

    def read(self, delivery: str) -> DataFrame:
        """Return all records, marked 'inserted', 'updated' or 'kept' by the latest ``delivery``."""
        records = self.stored.read()
        is_in_delivery = f"delivery = '{delivery}'"
        audit_defaults = {
            **{f"previous_{name}": name for name in self.tracked},
            "merge_action": "'kept'",
        }
        return records.selectExpr(
            *(
                name
                for name in records.columns
                if name not in ("delivery", *audit_defaults)
            ),
            *(
                f"if({is_in_delivery}, {name}, {default}) AS {name}"
                for name, default in audit_defaults.items()
            ),
        )

    def _as_previous(self) -> list[str]:
        return [f"{name} AS previous_{name}" for name in self.tracked]
