"""Schemas, parsing and validation for the six JSON Lines feeds.

Spark's JSON reader is both too lenient and too strict: it accepts single quotes and trailing text,
but drops numbers encoded as strings. Each declared field is therefore read as a variant and
converted separately, which also prevents one invalid field from affecting the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from starcast.functions.json_values import (
    is_missing,
    json_counts,
    json_date,
    json_number,
    json_text,
    json_text_list,
    json_text_map,
)
from starcast.functions.text import parse_calendar_date
from starcast.schema import USER_NUMERIC_COLUMNS, VOTE_COLUMNS

FieldParser = Callable[[Column], Column]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNumLen": str(2**31 - 1),
}
# Variant parsing rejects duplicate keys by default. With this enabled, the last value is used.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def parse_json_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add a ``record`` struct of variant fields, null unless ``raw_line`` is a single JSON object.

    Spark reads ``ALLOW_DUPLICATE_KEYS_SETTING`` at execution time, so it is left enabled in the
    session.
    """
    lines.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    # The parser stops after the first complete value. To detect trailing content, wrap the line in
    # an array with a sentinel, which parses as the second element only if nothing comes between.
    sentinel = F.xxhash64("raw_line")
    wrapped = F.concat(
        F.lit('{"items":['),
        "raw_line",
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    record_schema = StructType(
        [StructField(name, VariantType()) for name in (*field_names, "_seal")]
    )
    schema = (
        StructType().add("items", ArrayType(record_schema)).add("corrupt", "string")
    )
    is_well_formed = F.expr(
        "parsed.corrupt IS NULL AND array_size(parsed.items) = 2"
    ) & (F.expr("try_cast(get(parsed.items, 1)._seal AS bigint)") == sentinel)
    parsed = lines.withColumn(
        "parsed", F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn(
        "record", F.when(is_well_formed, F.expr("get(parsed.items, 0)"))
    )


@dataclass(frozen=True)
class JsonFeed:
    """A JSON feed definition: its name, target table, id field and parsers for the other fields."""

    name: str
    table: str
    id_field: str
    required: Mapping[str, FieldParser]
    optional: Mapping[str, FieldParser]

    @property
    def readers(self) -> dict[str, FieldParser]:
        """Parsers for all non-id fields, with required fields first."""
        return {**self.required, **self.optional}

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each ``raw_line`` into an id, typed fields and a ``problem`` code.

        ``problem`` is 'malformed' if the line is not exactly one standard JSON object, 'bad_id'
        if its id is missing, empty or not a string, and null if the line can be loaded.
        """
        parsed_columns = (
            parser(F.col(f"record.{name}")).alias(name)
            for name, parser in self.readers.items()
        )
        records = self._records(lines, list(self.readers))
        return records.select(*lines.columns, "problem", self.id_field, *parsed_columns)

    def conform(self, records: DataFrame) -> DataFrame:
        """Conform stored or parsed records to one schema: ``seq``, the id and the typed fields."""

        def cast_field(name: str) -> Column:
            if self.readers[name] is json_date:
                return parse_calendar_date(F.col(name).cast("string")).alias(name)
            return (
                F.col(name).cast("double")
                if self.readers[name] is json_number
                else F.col(name)
            )

        seq = (
            F.col("seq")
            if "seq" in records.columns
            else F.lit(0).cast("long").alias("seq")
        )
        return records.select(seq, self.id_field, *map(cast_field, self.readers))

    def validate(self, lines: DataFrame) -> DataFrame:
        """Add each line's first ``problem`` (null if valid) and the ``bad_fields`` that caused it.

        Runs the ``parse`` checks, then checks required fields for 'missing_field' and 'bad_value'.
        """
        required_fields = sorted(self.required)

        def filter_fields(predicate: Callable[[str], Column]) -> Column:
            matches = F.array(
                *(F.when(predicate(name), name) for name in required_fields)
            )
            return F.array_compact(matches.cast("array<string>"))

        def is_unparseable(name: str) -> Column:
            value = self.required[name](F.col(f"record.{name}"))
            if self.required[name] is json_counts:
                return F.coalesce(
                    F.exists(F.map_values(value), lambda n: n.isNull()), F.lit(True)
                )
            return value.isNull()

        validated = self._records(lines, required_fields).withColumns(
            {
                "missing": filter_fields(
                    lambda name: is_missing(F.col(f"record.{name}"))
                ),
                "unreadable": filter_fields(is_unparseable),
            }
        )
        return validated.selectExpr(
            *lines.columns,
            """coalesce(problem, CASE WHEN size(missing) > 0 THEN 'missing_field'
                                      WHEN size(unreadable) > 0 THEN 'bad_value' END) AS problem""",
            f"""CASE WHEN problem = 'malformed' THEN array()
                     WHEN problem = 'bad_id' THEN array('{self.id_field}')
                     WHEN size(missing) > 0 THEN missing ELSE unreadable END AS bad_fields""",
        )

    def _records(self, lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
        problem_expr = f"""CASE WHEN record IS NULL THEN 'malformed'
                           WHEN coalesce({self.id_field}, '') = '' THEN 'bad_id' END AS problem"""
        return (
            parse_json_records(lines, (self.id_field, *field_names))
            .withColumn(self.id_field, json_text(F.col(f"record.{self.id_field}")))
            .selectExpr("*", problem_expr)
        )


USERS = JsonFeed(
    "user",
    "user_profiles",
    "user_id",
    required={
        **dict.fromkeys(USER_NUMERIC_COLUMNS, json_number),
        "member_since": json_date,
    },
    optional={"user_name": json_text},
)
BUSINESSES = JsonFeed(
    "business",
    "businesses",
    "business_id",
    required=dict.fromkeys(("review_count", "stars", "is_open"), json_number),
    optional={
        "latitude": json_number,
        "longitude": json_number,
        "attributes": json_text_map,
        "business_name": json_text,
        "city": json_text,
        "categories": json_text_list,
    },
)
REVIEWS = JsonFeed(
    "review",
    "reviews",
    "business_id",
    required={**dict.fromkeys(VOTE_COLUMNS, json_number), "review_date": json_date},
    optional={
        "review_id": json_text,
        "user_id": json_text,
        "stars": json_number,
        "review_text": json_text,
    },
)
CHECKINS = JsonFeed(
    "checkin",
    "checkins",
    "business_id",
    required={"time_slots": json_counts},
    optional={},
)
TIPS = JsonFeed(
    "tip",
    "tips",
    "business_id",
    required={"tip_date": json_date},
    optional={"user_id": json_text, "tip_text": json_text},
)
PHOTOS = JsonFeed(
    "photo",
    "photos",
    "business_id",
    required={},
    optional={"photo_id": json_text, "caption": json_text},
)

ACTIVITY_FEEDS = (REVIEWS, CHECKINS, TIPS, PHOTOS)
JSON_FEEDS = (USERS, BUSINESSES, *ACTIVITY_FEEDS)
