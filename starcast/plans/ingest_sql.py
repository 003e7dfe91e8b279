"""DuckDB reference queries that define the expected output of the ingest jobs."""

from starcast.plans.text_sql import day, parse_decimal_sql
from starcast.schema import USER_NUMERIC_COLUMNS, VOTE_COLUMNS

_BUSINESS_NUMBERS = ("review_count", "stars", "is_open")
_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"


def _parse_csv_sql(feed: str, bad_count_condition: str, bad_stars_status: str) -> str:
    return f"""
WITH split AS (
    SELECT seq, file_name, string_split(raw_line, ',') AS f FROM csv_lines WHERE feed = '{feed}'
    QUALIFY raw_line <> first(raw_line) OVER (PARTITION BY file_name ORDER BY seq))
SELECT seq, file_name,
       CASE WHEN len(f) {bad_count_condition} THEN 'field_count'
            WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
            WHEN {parse_decimal_sql("f[3]")} IS NULL THEN '{bad_stars_status}' ELSE 'ok' END AS line_status,
       if(line_status = 'ok', f[1], NULL) AS user_id,
       if(line_status = 'ok', f[2], NULL) AS business_id,
       if(line_status = 'ok', {parse_decimal_sql("f[3]")}, NULL) AS stars
FROM split"""


def _json_text_sql(field: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN j ->> '$.{field}' END)"
    )


def _json_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(j ->> '$.{field}' AS DOUBLE) ELSE {parse_decimal_sql(_json_text_sql(field))} END"""


def _json_numbers_sql(*fields: str) -> str:
    return ", ".join(f"{_json_number_sql(field)} AS {field}" for field in fields)


JSON_RECORDS = f"""(
SELECT *, nullif(if(feed = 'user', {_json_text_sql("user_id")}, {_json_text_sql("business_id")}), '') AS id
FROM (SELECT seq, feed,
             CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^[ \t\r\n]*[{{]')
                  THEN raw_line END AS j
      FROM json_lines))"""

INGEST_RATINGS_CSV = _parse_csv_sql("ratings", "<> 3", "bad_stars")

INGEST_PAIRS_CSV = _parse_csv_sql("pairs", "< 2", "ok")

INGEST_USERS_JSON = f"""
SELECT seq, id AS user_id, {_json_numbers_sql(*USER_NUMERIC_COLUMNS)}, {day(_json_text_sql("member_since"))} AS member_since
FROM {JSON_RECORDS} WHERE feed = 'user' AND id IS NOT NULL"""

INGEST_BUSINESSES_JSON = f"""
SELECT seq, id AS business_id,
       {_json_numbers_sql(*_BUSINESS_NUMBERS, "latitude", "longitude")},
       CASE WHEN json_type(j, '$.attributes') = 'OBJECT'
            THEN len(json_keys(j, '$.attributes'))::INTEGER END AS n_attributes,
       j ->> '$.attributes.RestaurantsPriceRange2' AS price_text
FROM {JSON_RECORDS} WHERE feed = 'business' AND id IS NOT NULL"""

_TIME_SLOT_COUNTS = f"""[try_cast(n AS BIGINT) FOR n IN json_extract(j, '$.time_slots.*')
    IF json_type(n) IN {_INTEGER_TYPES}]"""

INGEST_ACTIVITY_JSON = f"""
SELECT seq, feed, id AS business_id,
       {", ".join(f"if(feed = 'review', {_json_number_sql(vote)}, NULL) AS {vote}" for vote in VOTE_COLUMNS)},
       CASE feed WHEN 'review' THEN {day(_json_text_sql("review_date"))}
                 WHEN 'tip' THEN {day(_json_text_sql("tip_date"))} END AS event_date,
       if(feed = 'checkin', coalesce(list_sum({_TIME_SLOT_COUNTS}), 0), NULL)::BIGINT AS checkin_total
FROM {JSON_RECORDS} WHERE feed IN ('review', 'checkin', 'tip', 'photo') AND id IS NOT NULL"""


def _validation_errors_sql(
    feed: str, numbers: tuple = (), dates: tuple = (), counts: tuple = ()
) -> str:
    invalid_conditions = {
        **{field: f"{_json_number_sql(field)} IS NULL" for field in numbers},
        **{field: f"{day(_json_text_sql(field))} IS NULL" for field in dates},
        **{
            field: f"""json_type(j, '$.{field}') <> 'OBJECT'
                OR len({_TIME_SLOT_COUNTS}) < len(json_keys(j, '$.{field}'))"""
            for field in counts
        },
    }
    missing_conditions = {
        field: f"coalesce(json_type(j, '$.{field}'), 'NULL') = 'NULL'"
        for field in invalid_conditions
    }

    def failed_fields_sql(conditions: dict[str, str]) -> str:
        field_exprs = ", ".join(
            f"if({condition}, '{field}', NULL)"
            for field, condition in sorted(conditions.items())
        )
        return f"[name FOR name IN [{field_exprs}]::VARCHAR[] IF name IS NOT NULL]"

    return f"""
SELECT seq, feed,
       CASE WHEN j IS NULL THEN 'malformed' WHEN id IS NULL THEN 'bad_id'
            WHEN len(missing) > 0 THEN 'missing_field' ELSE 'bad_value' END AS problem,
       CASE WHEN j IS NULL THEN []
            WHEN id IS NULL THEN [if(feed = 'user', 'user_id', 'business_id')]
            WHEN len(missing) > 0 THEN missing ELSE unreadable END AS bad_fields
FROM (SELECT *, {failed_fields_sql(missing_conditions)} AS missing, {failed_fields_sql(invalid_conditions)} AS unreadable
      FROM {JSON_RECORDS} WHERE feed = '{feed}')
WHERE id IS NULL OR len(missing) + len(unreadable) > 0"""


VALIDATE_JSON_DELIVERY = " UNION ALL ".join(
    [
        _validation_errors_sql(
            "user", numbers=USER_NUMERIC_COLUMNS, dates=("member_since",)
        ),
        _validation_errors_sql("business", numbers=_BUSINESS_NUMBERS),
        _validation_errors_sql("review", numbers=VOTE_COLUMNS, dates=("review_date",)),
        _validation_errors_sql("checkin", counts=("time_slots",)),
        _validation_errors_sql("tip", dates=("tip_date",)),
        _validation_errors_sql("photo"),
    ]
)

RATINGS_FILE_ROUND_TRIP = "SELECT user_id, business_id, stars FROM ratings"

PAIRS_FILE_ROUND_TRIP = "SELECT user_id, business_id, stars FROM score_pairs"


def _field_value_sql(field: str) -> str:
    if field.endswith(("_date", "_since")):
        return f"{day(field)} - DATE '1970-01-01'"
    if field.endswith("_id"):
        return f"ascii({field})"
    map_field_exprs = {
        "attributes": "cardinality(attributes)",
        "time_slots": "list_sum(map_values(time_slots))",
    }
    return map_field_exprs.get(field, field)


METADATA_FILES_ROUND_TRIP = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field}' AS field,
               count({day(field) if field.endswith(("_date", "_since")) else field}) AS n_values,
               round(fsum({_field_value_sql(field)}), 6) AS total, count(*) AS n_records
        FROM {table}"""
    for table, fields in {
        "user_profiles": ("user_id", *USER_NUMERIC_COLUMNS, "member_since"),
        "businesses": (
            "business_id",
            *_BUSINESS_NUMBERS,
            "latitude",
            "longitude",
            "attributes",
        ),
        "reviews": ("business_id", *VOTE_COLUMNS, "review_date"),
        "checkins": ("business_id", "time_slots"),
        "tips": ("business_id", "tip_date"),
        "photos": ("business_id",),
    }.items()
    for field in fields
)
