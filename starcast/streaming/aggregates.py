"""Streaming aggregations whose results are independent of row arrival order.

The batch operators ``review_stats`` and ``current_ratings`` are already order-independent, and are
applied to streams unchanged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.business import checkin_total
from starcast.functions.text import AS_OF_DATE, parse_calendar_date, days_since
from starcast.operators.activity import VISIT_DEFAULT_EXPRS
from starcast.operators.keyed import stack

# Reviews that match on these columns are treated as redeliveries of the same review.
REVIEW_DEDUP_KEY = ("review_id", "business_id", "review_date", "stars")


def visit_features(
    checkins: DataFrame, tips: DataFrame, photos: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compute the four check-in, tip and photo features in one aggregation over three streams."""
    events = stack(
        [
            checkins.select(
                "business_id",
                F.col("seq").alias("checkin_seq"),
                checkin_total(F.col("time_slots")).alias("checkins"),
            ),
            tips.select(
                "business_id",
                F.col("seq").alias("tip_seq"),
                days_since(F.col("tip_date"), as_of).alias("tip_age"),
            ),
            photos.selectExpr("business_id", "true AS photo"),
        ]
    )
    features = events.groupBy("business_id").agg(
        F.expr("max_by(checkins, checkin_seq) AS checkin_total"),
        F.expr("count(tip_seq) AS tip_count"),
        F.expr("min_by(tip_age, tip_seq) AS tip_age_days"),
        F.expr("count(photo) AS photo_count"),
    )
    return features.selectExpr("business_id", *VISIT_DEFAULT_EXPRS)


def monthly_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and compute their count and mean stars per business and calendar month.

    Reviews without a valid date are dropped. There is no watermark, because a late or redelivered
    review may arrive at any time.
    """
    month = F.trunc(parse_calendar_date(F.col("review_date")), "month")
    return (
        reviews.select(*REVIEW_DEDUP_KEY)
        .filter(month.isNotNull())
        .dropDuplicates()
        .groupBy("business_id", month.alias("review_month"))
        .agg(F.expr("count(*) AS n_reviews"), F.expr("avg(stars) AS mean_stars"))
    )
