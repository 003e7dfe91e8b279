"""DuckDB reference queries for the feature jobs."""

from starcast.operators.features import FEATURES
from starcast.plans.ratings_sql import NON_NULL_RATINGS
from starcast.plans.text_sql import (
    age_in_days_sql,
    parse_decimal_sql,
    latest_per_key_sql,
)
from starcast.schema import COMPLIMENT_COLUMNS, USER_STAT_COLUMNS

USER_FEATURES = f"""
SELECT user_id, {", ".join(f"{name}::DOUBLE AS user_{name}" for name in USER_STAT_COLUMNS)},
       {", ".join(f"{name}::DOUBLE AS {name}" for name in COMPLIMENT_COLUMNS)},
       {age_in_days_sql("member_since")} AS user_age_days
FROM {latest_per_key_sql("user_profiles", "user_id")}"""

BUSINESS_FEATURES = f"""
SELECT business_id, review_count::DOUBLE AS business_review_count, stars AS business_stars,
       is_open::DOUBLE AS is_open,
       coalesce({parse_decimal_sql("attributes['RestaurantsPriceRange2']")}, 2.5) AS price_range,
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
FROM {latest_per_key_sql("businesses", "business_id")}"""

REVIEW_STATS = f"""
SELECT business_id, count(*) AS n_reviews, avg(useful) AS review_useful, avg(funny) AS review_funny,
       avg(cool) AS review_cool, avg({age_in_days_sql("review_date")}) AS review_age_days
FROM reviews GROUP BY business_id"""

TIP_STATS = f"""
SELECT business_id, count(*) AS tip_count, first({age_in_days_sql("tip_date")} ORDER BY seq) AS tip_age_days
FROM tips GROUP BY business_id"""

PHOTO_COUNTS = (
    "SELECT business_id, count(*) AS photo_count FROM photos GROUP BY business_id"
)

CHECKIN_TOTALS = f"""
SELECT business_id, coalesce(list_sum(map_values(time_slots)), 0)::BIGINT AS checkin_total
FROM {latest_per_key_sql("checkins", "business_id")}"""

CHECKIN_TIP_EXTRA_FEATURES = f"""
WITH slots AS (
    SELECT business_id, slot.key[:3] AS weekday, try_cast(slot.key[5:] AS INTEGER) AS clock,
           slot.value AS visits
    FROM (SELECT business_id, unnest(map_entries(time_slots)) AS slot
          FROM {latest_per_key_sql("checkins", "business_id")})
    WHERE slot.value > 0
      AND regexp_full_match(slot.key, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-([0-9]|1[0-9]|2[0-3])')),
weeks AS (
    SELECT business_id, count(*) AS n_slots,
           sum(if(weekday IN ('Sat', 'Sun'), visits, 0)) / sum(visits) AS weekend_share
    FROM slots GROUP BY business_id),
peaks AS (
    SELECT business_id, first(clock ORDER BY visits DESC, clock) AS peak_hour
    FROM (SELECT business_id, clock, sum(visits) AS visits FROM slots GROUP BY ALL)
    GROUP BY business_id),
fresh AS (
    SELECT business_id, min(days_old) AS newest,
           count(*) FILTER (days_old BETWEEN 0 AND 364) AS n_recent
    FROM (SELECT business_id, {age_in_days_sql("tip_date")} AS days_old FROM tips) GROUP BY business_id)
SELECT business_id, coalesce(n_slots, 0)::INTEGER AS busy_slots, weekend_share, peak_hour,
       newest AS newest_tip_age_days, coalesce(n_recent, 0) AS recent_tips
FROM (SELECT business_id FROM checkins UNION SELECT business_id FROM tips)
LEFT JOIN weeks USING (business_id)
LEFT JOIN peaks USING (business_id)
LEFT JOIN fresh USING (business_id)"""


def with_visits(relation: str) -> str:
    """Build SQL that joins the four check-in, tip and photo features to ``relation``."""
    return f"""(
SELECT r.*, coalesce(c.checkin_total, 0) AS checkin_total, coalesce(t.tip_count, 0) AS tip_count,
       if(t.tip_count IS NULL, 0, t.tip_age_days) AS tip_age_days,
       coalesce(p.photo_count, 0) AS photo_count
FROM {relation} r
LEFT JOIN ({CHECKIN_TOTALS}) c USING (business_id)
LEFT JOIN ({TIP_STATS}) t USING (business_id)
LEFT JOIN ({PHOTO_COUNTS}) p USING (business_id))"""


def distinct_business_ids_sql(*tables: str) -> str:
    """Build SQL for the distinct business ids across ``tables``."""
    return f"({' UNION '.join(f'SELECT business_id FROM {table}' for table in tables)})"


def _with_business_features(relation: str) -> str:
    return with_visits(f"""(
SELECT * EXCLUDE (n_reviews) FROM {relation}
LEFT JOIN ({REVIEW_STATS}) USING (business_id)
LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id))""")


def _feature_matrix_sql(relation: str) -> str:
    return f"""
SELECT seq, user_id, business_id,
       {", ".join(f"{name}::FLOAT AS {name}" for name in ("stars", *FEATURES))}
FROM {_with_business_features(relation)} LEFT JOIN ({USER_FEATURES}) USING (user_id)"""


def unpivot_features_sql(relation: str) -> str:
    """Build SQL that unpivots the feature matrix of ``relation``.

    The result has one row per input row and ``feature``, with the value ``x`` and the ``stars``.
    """
    return f"""(
SELECT stars, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS x, 1 AS one
FROM ({_feature_matrix_sql(relation)}))"""


FEATURE_NAMES = f"""(
SELECT unnest({list(FEATURES)}) AS feature,
       unnest(range({len(FEATURES)}))::INTEGER AS feature_index)"""

BUSINESS_FEATURE_TABLE = "SELECT * FROM " + _with_business_features(
    distinct_business_ids_sql("businesses", "reviews", "checkins", "tips", "photos")
)

TRAINING_FEATURE_MATRIX = _feature_matrix_sql(NON_NULL_RATINGS)

SCORING_FEATURE_MATRIX = (
    f"SELECT * EXCLUDE (stars) FROM ({_feature_matrix_sql('score_pairs')})"
)

FEATURE_RANGES = f"""
SELECT feature, feature_index, count(x) AS n_values, count(one) - count(x) AS n_nulls,
       min(x) AS min_value, max(x) AS max_value
FROM {FEATURE_NAMES} LEFT JOIN {unpivot_features_sql(NON_NULL_RATINGS)} USING (feature) GROUP BY ALL"""

_BOUNDS = (
    f"min({f})::DOUBLE AS low_{f}, max({f})::DOUBLE AS high_{f}" for f in FEATURES
)
_SCALED = (
    f"({f}::DOUBLE - low_{f}) / if(high_{f} = low_{f}, 1, high_{f} - low_{f}) AS {f}"
    for f in FEATURES
)

SCALED_SCORING_MATRIX = f"""
SELECT seq, user_id, business_id, {", ".join(_SCALED)}
FROM ({SCORING_FEATURE_MATRIX}), (SELECT {", ".join(_BOUNDS)} FROM ({TRAINING_FEATURE_MATRIX}))"""
