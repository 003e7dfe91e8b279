"""Ingestion of deliveries (batches of raw lines) into typed per-feed tables and a quarantine."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.keyed import stack
from starcast.session import map_concurrently
from starcast.sources.csv_feeds import CsvFeed
from starcast.sources.json_feeds import JsonFeed
from starcast.sources.stored_table import StoredTable, compute_content_fingerprint
from starcast.storage import materialize, scratch_scope

Feed = CsvFeed | JsonFeed


def filter_lines_by_feed(lines: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Return the lines that belong to any of ``feeds``."""
    return lines.filter(F.col("feed").isin([feed.name for feed in feeds]))


@dataclass(frozen=True)
class LandingZone:
    """A directory containing the typed feed tables and the quarantine table."""

    spark: SparkSession
    folder: str

    def table(self, feed: Feed) -> StoredTable:
        """Return the table of valid records for ``feed``, including their ``seq``."""
        return StoredTable(self.spark, f"{self.folder}/{feed.name}")

    @property
    def quarantine(self) -> StoredTable:
        """The table of rejected raw lines from all feeds, with their ``problem`` codes."""
        return StoredTable(self.spark, f"{self.folder}/quarantine")

    def load(
        self, lines: DataFrame, feeds: Sequence[Feed], label: str | None = None
    ) -> Delivery:
        """Parse each line once and store it. Lines outside ``feeds`` are quarantined as unknown.

        ``label`` identifies the delivery and defaults to a fingerprint of its lines. Loading is
        idempotent: a retry adds no duplicates and completes a partial load.
        """
        label = label or compute_content_fingerprint(lines)
        file_name_expr = (
            "file_name" if "file_name" in lines.columns else "string(NULL) AS file_name"
        )
        raw_columns = ("seq", "feed", file_name_expr, "raw_line")

        def ingest_feed(feed: Feed) -> DataFrame:
            parsed = materialize(feed.parse(filter_lines_by_feed(lines, [feed])))
            valid_records = parsed.filter("problem IS NULL").drop(
                "problem", "feed", "raw_line"
            )
            self.table(feed).add(valid_records, label)
            return parsed.filter("problem IS NOT NULL").selectExpr(
                *raw_columns, "problem"
            )

        is_known_feed = F.col("feed").isin([feed.name for feed in feeds])
        unknown_feed_lines = lines.filter(~is_known_feed).selectExpr(
            *raw_columns, "'unknown_feed' AS problem"
        )
        if not all(
            table.has(label) for table in (self.quarantine, *map(self.table, feeds))
        ):
            with scratch_scope(self.spark):
                self.quarantine.add(
                    stack(
                        [
                            *map_concurrently(self.spark, ingest_feed, feeds),
                            unknown_feed_lines,
                        ]
                    ),
                    label,
                )
        return Delivery(self, label)


@dataclass(frozen=True)
class Delivery:
    """A handle for reading one ingested batch from its landing zone."""

    landing: LandingZone
    label: str

    def accepted(self, feed: Feed) -> DataFrame:
        """Return the typed records that this delivery added for ``feed``."""
        return self.landing.table(feed).read_labelled(self.label)

    def rejected(self) -> DataFrame:
        """Return the lines quarantined from this delivery."""
        return self.landing.quarantine.read_labelled(self.label)
