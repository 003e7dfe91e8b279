"""Per-business aggregates of reviews, check-ins, tips and photos.

Each supports partial aggregation before the shuffle, so even a heavily skewed business shuffles
only one row per task. Duplicate records are counted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.business import checkin_total
from starcast.functions.text import AS_OF_DATE, days_since
from starcast.operators.keyed import get_latest_per_key, full_outer_join_all
from starcast.schema import VOTE_COLUMNS

REVIEW_FEATURES = ("review_useful", "review_funny", "review_cool", "review_age_days")
VISIT_FEATURES = ("checkin_total", "tip_count", "tip_age_days", "photo_count")

REVIEW_MEANS = tuple(
    f"try_divide({name}_sum, {name}_n) AS {name}" for name in REVIEW_FEATURES
)
# Default to 0 for businesses without records. The age stays null if the first tip's date is invalid.
VISIT_DEFAULT_EXPRS = (
    "coalesce(checkin_total, 0) AS checkin_total",
    "coalesce(tip_count, 0) AS tip_count",
    "if(tip_count > 0, tip_age_days, 0) AS tip_age_days",
    "coalesce(photo_count, 0) AS photo_count",
)

TIME_SLOT_PATTERN = r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-(1?[0-9]|2[0-3])\z"
RECENT_DAYS = 365

# Ages in the stored state are relative to this date, so the state is valid for any ``as_of``.
STATE_REFERENCE_DATE = date(1970, 1, 1)


def aggregate_reviews(reviews: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Compute ``n_reviews`` and the sum and non-null count of each review feature per business."""
    review_values = reviews.select(
        "business_id",
        *(F.expr(f"double({vote}) AS review_{vote}") for vote in VOTE_COLUMNS),
        days_since(F.col("review_date"), as_of).cast("double").alias("review_age_days"),
    )
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}_{suffix}")
        for name in REVIEW_FEATURES
        for agg_func, suffix in (("sum", "sum"), ("count", "n"))
    ]
    return review_values.groupBy("business_id").agg(
        F.expr("count(*) AS n_reviews"), *agg_exprs
    )


def review_stats(reviews: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Compute the review count, mean votes and mean age per business. Supports streaming input."""
    return aggregate_reviews(reviews, as_of).selectExpr(
        "business_id", "n_reviews", *REVIEW_MEANS
    )


def aggregate_checkins(checkins: DataFrame) -> DataFrame:
    """Return the check-in total of each business's latest record, which supersedes earlier ones."""
    latest_total = F.max_by(checkin_total(F.col("time_slots")), "seq")
    return checkins.groupBy("business_id").agg(latest_total.alias("checkin_total"))


def aggregate_tips(tips: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Compute each business's tip count and the age of its first tip by input order, not by date."""
    first_tip_age = F.min_by(days_since(F.col("tip_date"), as_of), "seq")
    return tips.groupBy("business_id").agg(
        F.expr("count(*) AS tip_count"), first_tip_age.alias("tip_age_days")
    )


def count_photos(photos: DataFrame) -> DataFrame:
    """Count the photo records per business."""
    return photos.groupBy("business_id").agg(F.expr("count(*) AS photo_count"))


def build_activity_state(
    reviews: DataFrame, checkins: DataFrame, tips: DataFrame, photos: DataFrame
) -> DataFrame:
    """Build one state row per business, allowing incremental updates without rereading history."""
    aggregates = [
        aggregate_reviews(reviews, STATE_REFERENCE_DATE),
        aggregate_checkins(checkins),
        aggregate_tips(tips, STATE_REFERENCE_DATE),
        count_photos(photos),
    ]
    return full_outer_join_all("business_id", aggregates)


def update_activity_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``state``, returning rows only for the businesses in ``updates``.

    The records aggregated in ``updates`` must come after those in ``state``.
    """
    merge_overrides = {
        "business_id": "business_id",
        "checkin_total": "coalesce(later.checkin_total, stored.checkin_total)",
        "tip_age_days": "if(stored.tip_count > 0, stored.tip_age_days, later.tip_age_days)",
    }

    def build_merge_expr(name: str) -> str:
        return merge_overrides.get(
            name, f"coalesce(stored.{name}, 0) + coalesce(later.{name}, 0)"
        )

    joined = updates.alias("later").join(state.alias("stored"), "business_id", "left")
    return joined.selectExpr(
        *(f"{build_merge_expr(name)} AS {name}" for name in state.columns)
    )


def compute_activity_features(state: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Derive the eight review, check-in, tip and photo features from ``state`` for ``as_of``."""
    offset_days = (as_of - STATE_REFERENCE_DATE).days
    rebased_state = state.withColumns(
        {
            "review_age_days_sum": F.expr(
                f"review_age_days_sum + review_age_days_n * {offset_days}"
            ),
            "tip_age_days": F.col("tip_age_days") + offset_days,
        }
    )
    return rebased_state.selectExpr("business_id", *REVIEW_MEANS, *VISIT_DEFAULT_EXPRS)


def compute_visit_patterns(
    checkins: DataFrame, tips: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compute each business's check-in time patterns, from its latest record, and tip recency."""

    def sum_visits(condition: str) -> str:
        return f"aggregate(slots, 0L, (n, slot) -> n + if({condition}, slot.visits, 0))"

    active_slots = f"filter(map_entries(time_slots), e -> e.value > 0 AND e.key RLIKE r'{TIME_SLOT_PATTERN}')"
    slot_struct = "struct(left(e.key, 3) AS day, int(substr(e.key, 5)) AS hour, e.value AS visits)"
    checkin_patterns = (
        get_latest_per_key(
            checkins.select("seq", "business_id", "time_slots"), ["business_id"]
        )
        .selectExpr(
            "business_id", f"transform({active_slots}, e -> {slot_struct}) AS slots"
        )
        .selectExpr(
            "*",
            f"transform(sequence(0, 23), h -> {sum_visits('slot.hour = h')}) AS by_hour",
        )
        .selectExpr(
            "business_id",
            "array_size(slots) AS busy_slots",
            "try_divide({}, {}) AS weekend_share".format(
                sum_visits("slot.day IN ('Sat', 'Sun')"), sum_visits("true")
            ),
            "int(array_position(by_hour, nullif(array_max(by_hour), 0)) - 1) AS peak_hour",
        )
    )
    tip_age = days_since(F.col("tip_date"), as_of)
    tip_recency = tips.groupBy("business_id").agg(
        F.min(tip_age).alias("newest_tip_age_days"),
        F.count_if(tip_age.between(0, RECENT_DAYS - 1)).alias("recent_tips"),
    )
    return full_outer_join_all("business_id", [checkin_patterns, tip_recency]).fillna(
        0, ["busy_slots", "recent_tips"]
    )
