"""Parsing for the two CSV feeds: ratings and pairs to score.

Fields are positional and split on every comma. Quotes are treated as literal characters and ids
are not trimmed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import plain_decimal
from starcast.operators.joins import lookup_join


def drop_header_lines(
    lines: DataFrame, header_candidates: DataFrame | None = None
) -> DataFrame:
    """Drop every line equal to its file's first line, since concatenated exports repeat the header.

    ``header_candidates`` is an optional subset of ``lines`` containing every file's first line.
    """
    headers = (
        (lines if header_candidates is None else header_candidates)
        .groupBy("file_name")
        .agg(F.expr("min_by(raw_line, seq) AS header"))
    )
    return (
        lookup_join(lines, headers, "file_name")
        .filter("raw_line <> header")
        .select(lines.columns)
    )


def split_csv_fields(
    lines: DataFrame, header_candidates: DataFrame | None = None
) -> DataFrame:
    """Drop headers, split each line into ``fields`` and extract the first two as id columns."""
    return drop_header_lines(lines, header_candidates).selectExpr(
        "*",
        "split(raw_line, ',') AS fields",
        "get(fields, 0) AS user_id",
        "get(fields, 1) AS business_id",
    )


@dataclass(frozen=True)
class CsvFeed:
    """A feed of ``user,business,stars`` lines; without ``needs_stars`` the ids are enough."""

    name: str
    needs_stars: bool

    def parse(self, lines: DataFrame) -> DataFrame:
        """Drop headers and parse each ``raw_line`` into typed fields and a ``problem`` code.

        ``problem`` is the first of 'field_count', 'empty_id' and 'bad_stars' that applies, or null.
        """
        parsed = split_csv_fields(lines).withColumn(
            "stars", plain_decimal(F.expr("get(fields, 2)"))
        )
        invalid_field_count = (
            "size(fields) <> 3" if self.needs_stars else "size(fields) < 2"
        )
        problem_expr = f"""CASE WHEN {invalid_field_count} THEN 'field_count'
                           WHEN user_id = '' OR business_id = '' THEN 'empty_id'
                           WHEN {self.needs_stars} AND stars IS NULL THEN 'bad_stars' END"""
        return parsed.selectExpr(
            *lines.columns,
            f"{problem_expr} AS problem",
            "user_id",
            "business_id",
            "stars",
        )

    def conform(self, records: DataFrame) -> DataFrame:
        """Project stored or parsed records to common columns, dropping any without required stars."""
        projected = records.select("seq", "user_id", "business_id", "stars")
        return projected.dropna(subset="stars") if self.needs_stars else projected


RATINGS = CsvFeed("ratings", needs_stars=True)
PAIRS = CsvFeed("pairs", needs_stars=False)
