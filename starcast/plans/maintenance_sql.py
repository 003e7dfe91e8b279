"""DuckDB reference queries that fully recompute the expected table contents after a delivery."""

from starcast.plans import ingest_sql
from starcast.plans.features_sql import BUSINESS_FEATURES
from starcast.plans.filtering_sql import scored_pairs_sql
from starcast.plans.ratings_sql import LATEST_RATINGS, NON_NULL_RATINGS
from starcast.plans.similarity_sql import BUSINESS_PEARSON_MATRIX, build_correlation_sql
from starcast.plans.text_sql import day, parse_decimal_sql, latest_per_key_sql
from starcast.schema import USER_NUMERIC_COLUMNS

_PAIR_KEYS = "user_id, business_id"
_NEW_RATINGS, _NEW_PAIRS = (
    f"(SELECT seq, {_PAIR_KEYS}, stars FROM ({ingest_query}) WHERE line_status = 'ok')"
    for ingest_query in (ingest_sql.INGEST_RATINGS_CSV, ingest_sql.INGEST_PAIRS_CSV)
)
_ALL_RATINGS = f"""(
SELECT * REPLACE ([0, seq] AS seq) FROM {NON_NULL_RATINGS}
UNION ALL SELECT * REPLACE ([1, seq] AS seq) FROM {_NEW_RATINGS})"""


def _build_upsert_sql(target_query: str, changes_query: str, key: str) -> str:
    return f"""
WITH stored AS ({target_query}), changes AS ({changes_query})
SELECT {key}, if({key} IN (SELECT {key} FROM stored), 'updated', 'inserted') AS merge_action,
       * EXCLUDE ({key})
FROM changes
UNION ALL SELECT {key}, 'kept', * EXCLUDE ({key}) FROM stored ANTI JOIN changes USING ({key})"""


UPSERT_USER_PROFILES = _build_upsert_sql(
    f"""SELECT user_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in USER_NUMERIC_COLUMNS)},
               {day("member_since")} AS member_since
        FROM {latest_per_key_sql("user_profiles", "user_id")}""",
    f"SELECT * EXCLUDE (seq) FROM {latest_per_key_sql(f'({ingest_sql.INGEST_USERS_JSON})', 'user_id')}",
    "user_id",
)

UPSERT_BUSINESSES = _build_upsert_sql(
    BUSINESS_FEATURES,
    f"""SELECT business_id, review_count AS business_review_count, stars AS business_stars, is_open,
               coalesce({parse_decimal_sql("price_text")}, 2.5) AS price_range,
               coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
        FROM {latest_per_key_sql(f"({ingest_sql.INGEST_BUSINESSES_JSON})", "business_id")}""",
    "business_id",
)

MERGE_RATING_DELIVERY = f"""
SELECT {_PAIR_KEYS}, coalesce(d.stars, s.stars) AS stars, s.stars AS previous_stars,
       CASE WHEN s.stars IS NULL THEN 'inserted' WHEN d.stars IS NULL THEN 'kept' ELSE 'updated' END
           AS merge_action
FROM {LATEST_RATINGS} s FULL JOIN {latest_per_key_sql(_NEW_RATINGS, _PAIR_KEYS)} d USING ({_PAIR_KEYS})"""

REFRESH_ACTIVITY_FEATURES = f"""
WITH events AS (
    SELECT 1 AS part, * FROM ({ingest_sql.INGEST_ACTIVITY_JSON})
    UNION ALL BY NAME
    SELECT 'review' AS feed, business_id, useful, funny, cool, {day("review_date")} AS event_date
    FROM reviews
    UNION ALL BY NAME
    SELECT 0 AS part, seq, 'checkin' AS feed, business_id,
           list_sum(map_values(time_slots))::BIGINT AS checkin_total
    FROM checkins
    UNION ALL BY NAME
    SELECT 0 AS part, seq, 'tip' AS feed, business_id, {day("tip_date")} AS event_date FROM tips
    UNION ALL BY NAME
    SELECT 'photo' AS feed, business_id FROM photos)
SELECT business_id, avg(useful) AS review_useful, avg(funny) AS review_funny,
       avg(cool) AS review_cool, avg(days_old) FILTER (feed = 'review') AS review_age_days,
       coalesce(last(checkin_total ORDER BY part, seq) FILTER (feed = 'checkin'), 0)
           AS checkin_total,
       count(*) FILTER (feed = 'tip') AS tip_count,
       if(tip_count = 0, 0, first(days_old ORDER BY part, seq) FILTER (feed = 'tip'))
           AS tip_age_days,
       count(*) FILTER (feed = 'photo') AS photo_count
FROM (SELECT *, (DATE '2020-01-01' - event_date)::INTEGER AS days_old FROM events)
GROUP BY business_id"""

REFRESH_BUSINESS_SIMILARITY = f"""
SELECT a AS business_a, b AS business_b, n.n_common, n.weight, o.n_common AS old_n_common,
       o.weight AS old_weight
FROM {build_correlation_sql("business_id", "user_id", latest_per_key_sql(_ALL_RATINGS, _PAIR_KEYS))} n
LEFT JOIN ({BUSINESS_PEARSON_MATRIX}) o ON o.business_a = a AND o.business_b = b
WHERE a < b AND (n.n_common IS DISTINCT FROM o.n_common OR abs(n.weight - o.weight) > 1e-9)"""

SCORE_DELIVERED_PAIRS = f"""
SELECT * EXCLUDE (stars) FROM ({scored_pairs_sql(ratings=_ALL_RATINGS, pairs=_NEW_PAIRS)})"""
