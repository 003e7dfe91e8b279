"""DuckDB reference query for point-in-time features, joining each review to all prior activity."""

from starcast.plans.text_sql import day, latest_per_key_sql

_REVIEWS = f"(SELECT *, {day('review_date')} AS happened FROM reviews)"
_TIPS = f"(SELECT *, {day('tip_date')} AS happened FROM tips)"


def _prior_aggregates_sql(events: str, join_key: str, agg_exprs: str) -> str:
    return f"""(
SELECT o.user_id, o.business_id, o.review_day, {agg_exprs}
FROM occasions o LEFT JOIN {events} e ON e.{join_key} = o.{join_key} AND happened < review_day
GROUP BY ALL)"""


_BUSINESS_AGGREGATES = """count(happened) AS business_review_count, avg(stars) AS business_stars,
avg(useful) AS review_useful, avg(funny) AS review_funny, avg(cool) AS review_cool,
avg(review_day - happened) AS review_age_days"""
_USER_AGGREGATES = (
    "count(happened) AS user_review_count, avg(stars) AS user_average_stars"
)
_TIP_AGGREGATES = """count(happened) AS tip_count,
coalesce(arg_min(review_day - happened, seq), 0)::INTEGER AS tip_age_days"""

POINT_IN_TIME_FEATURES = f"""
WITH occasions AS (
    SELECT DISTINCT user_id, business_id, happened AS review_day FROM {_REVIEWS}
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND happened IS NOT NULL)
SELECT * EXCLUDE (joined), (review_day - joined)::INTEGER AS user_age_days
FROM {_prior_aggregates_sql(_REVIEWS, "business_id", _BUSINESS_AGGREGATES)}
NATURAL JOIN {_prior_aggregates_sql(_REVIEWS, "user_id", _USER_AGGREGATES)}
NATURAL JOIN {_prior_aggregates_sql(_TIPS, "business_id", _TIP_AGGREGATES)}
LEFT JOIN (SELECT user_id, {day("member_since")} AS joined FROM {latest_per_key_sql("user_profiles", "user_id")})
    USING (user_id)"""
