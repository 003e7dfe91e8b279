"""Input table schemas and column groups.

``seq`` is a record's position in its input and determines the order of records with duplicate
keys. Dates are stored as strings because some values cannot be parsed.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

COMPLIMENT_COLUMNS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)
VOTE_COLUMNS = ("useful", "funny", "cool")
USER_STAT_COLUMNS = ("review_count", "average_stars", *VOTE_COLUMNS, "fans")
USER_NUMERIC_COLUMNS = (*USER_STAT_COLUMNS, *COMPLIMENT_COLUMNS)
PAIR_KEY = ("user_id", "business_id")

SCHEMAS = {
    "ratings": "seq bigint, user_id string, business_id string, stars double",
    "score_pairs": "seq bigint, user_id string, business_id string, stars double",
    "user_profiles": (
        "seq bigint, user_id string, user_name string, review_count bigint, average_stars double, "
        + "".join(
            f"{name} bigint, " for name in (*VOTE_COLUMNS, "fans", *COMPLIMENT_COLUMNS)
        )
        + "member_since string"
    ),
    "businesses": (
        "seq bigint, business_id string, business_name string, city string, latitude double, "
        "longitude double, stars double, review_count bigint, is_open int, "
        "attributes map<string,string>, categories array<string>"
    ),
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, useful bigint, "
        "funny bigint, cool bigint, review_date string, review_text string"
    ),
    "checkins": "seq bigint, business_id string, time_slots map<string,bigint>",
    "tips": "seq bigint, business_id string, user_id string, tip_date string, tip_text string",
    "photos": "photo_id string, business_id string, caption string",
    "csv_lines": "seq bigint, feed string, file_name string, raw_line string",
    "json_lines": "seq bigint, feed string, raw_line string",
}


@dataclass(frozen=True)
class MetadataTables:
    """The six source tables for the model's features."""

    user_profiles: DataFrame
    businesses: DataFrame
    reviews: DataFrame
    checkins: DataFrame
    tips: DataFrame
    photos: DataFrame


METADATA_TABLES = tuple(field.name for field in fields(MetadataTables))
