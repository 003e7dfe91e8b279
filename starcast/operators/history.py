"""Point-in-time features, computed from activity before each review's day to prevent leakage.

Activity is first aggregated by id and day, so each running-total window has at most one row per
calendar day, regardless of how many reviews a business has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import parse_calendar_date
from starcast.operators.joins import lookup_join
from starcast.operators.keyed import get_latest_per_key, stack
from starcast.schema import PAIR_KEY, VOTE_COLUMNS
from starcast.storage import materialize

POINT_IN_TIME_KEYS = (*PAIR_KEY, "review_day")
HISTORY_FEATURES = {
    "business_review_count": "business.n_reviews",
    "business_stars": "business.stars",
    **{f"review_{vote}": f"business.{vote}" for vote in VOTE_COLUMNS},
    "review_age_days": "unix_date(review_day) - business.day_number",
    "user_review_count": "user.n_reviews",
    "user_average_stars": "user.stars",
    "tip_count": "business.n_tips",
    "tip_age_days": "coalesce(datediff(review_day, business.first_tip.review_day), 0)",
    "user_age_days": "datediff(review_day, joined)",
}


def get_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Return the ids, ``review_day``, stars and votes of reviews with a parseable date."""
    review_day = parse_calendar_date(F.col("review_date")).alias("review_day")
    return reviews.select(*PAIR_KEY, review_day, "stars", *VOTE_COLUMNS).dropna(
        subset="review_day"
    )


def compute_point_in_time_features(
    reviews: DataFrame, tips: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute ``HISTORY_FEATURES`` for each distinct user, business and review day."""
    dated_reviews = materialize(get_dated_reviews(reviews)).withColumn(
        "day_number", F.unix_date("review_day")
    )
    dated_tips = (
        tips.select(
            "business_id",
            "seq",
            parse_calendar_date(F.col("tip_date")).alias("review_day"),
        )
        .dropna(subset="review_day")
        .selectExpr("business_id", "review_day", "struct(seq, review_day) AS tip")
    )
    tip_aggs = {
        "n_tips": "coalesce(sum(count(tip)) {before}, 0)",
        "first_tip": "min(min(tip)) {before}",
    }
    history_by_entity = {
        "business": _aggregate_prior_days(
            stack([dated_reviews, dated_tips]),
            "business",
            ("stars", *VOTE_COLUMNS, "day_number"),
            tip_aggs,
        ),
        "user": _aggregate_prior_days(dated_reviews, "user", ("stars",), {}),
    }
    features = dated_reviews.select(*POINT_IN_TIME_KEYS).dropna().distinct()
    for entity_type, history in history_by_entity.items():
        features = lookup_join(features, history, [f"{entity_type}_id", "review_day"])
    signup_dates = profiles.select(
        "seq", "user_id", parse_calendar_date(F.col("member_since")).alias("joined")
    )
    return lookup_join(
        features, get_latest_per_key(signup_dates, ["user_id"]), "user_id"
    ).selectExpr(
        *POINT_IN_TIME_KEYS,
        *(f"{expr} AS {name}" for name, expr in HISTORY_FEATURES.items()),
    )


def _aggregate_prior_days(
    events: DataFrame,
    entity_type: str,
    mean_cols: tuple[str, ...],
    extra_aggs: dict[str, str],
) -> DataFrame:
    """Return, for each id and day, a struct of aggregates over all earlier days."""
    prior_days_window = (
        f"OVER (PARTITION BY {entity_type}_id ORDER BY review_day "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    agg_exprs = [
        f"coalesce(sum(count(day_number)) {prior_days_window}, 0) AS n_reviews",
        *(
            f"try_divide(sum(sum(double({name}))) {prior_days_window}, sum(count({name})) {prior_days_window}) AS {name}"
            for name in mean_cols
        ),
        *(
            f"{template.format(before=prior_days_window)} AS {name}"
            for name, template in extra_aggs.items()
        ),
    ]
    daily_groups = events.groupBy(f"{entity_type}_id", "review_day")
    return daily_groups.agg(
        F.expr(f"struct({', '.join(agg_exprs)}) AS `{entity_type}`")
    )
