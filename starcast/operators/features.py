"""The model's 32 features: 18 user features and 14 business features.

The five business sources are merged first, so the large rating table is joined only twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.business import coordinate, price_range
from starcast.functions.text import AS_OF_DATE, days_since
from starcast.operators import activity
from starcast.operators.activity import REVIEW_FEATURES, VISIT_FEATURES
from starcast.operators.joins import lookup_join
from starcast.operators.keyed import get_latest_per_key, full_outer_join_all
from starcast.schema import COMPLIMENT_COLUMNS, USER_STAT_COLUMNS, MetadataTables
from starcast.session import map_concurrently
from starcast.storage import materialize

PROFILE_FEATURES = (
    "business_review_count",
    "business_stars",
    "is_open",
    "price_range",
    "latitude",
    "longitude",
)
USER_FEATURES = (
    *(f"user_{name}" for name in USER_STAT_COLUMNS),
    *COMPLIMENT_COLUMNS,
    "user_age_days",
)
BUSINESS_FEATURES = (*REVIEW_FEATURES, *PROFILE_FEATURES, *VISIT_FEATURES)
# Column order of the feature vector.
FEATURES = (*REVIEW_FEATURES, *PROFILE_FEATURES, *USER_FEATURES, *VISIT_FEATURES)

FEATURES_BY_SOURCE = {
    "reviews": REVIEW_FEATURES,
    "businesses": PROFILE_FEATURES,
    "user_profiles": USER_FEATURES,
    "checkins": ("checkin_total",),
    "tips": ("tip_count", "tip_age_days"),
    "photos": ("photo_count",),
}


def build_user_features(profiles: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Build the 18 user features from each user's latest record."""
    features = profiles.select(
        "seq",
        "user_id",
        *(F.expr(f"double({name}) AS user_{name}") for name in USER_STAT_COLUMNS),
        *(F.expr(f"double({name}) AS {name}") for name in COMPLIMENT_COLUMNS),
        days_since(F.col("member_since"), as_of).alias("user_age_days"),
    )
    return get_latest_per_key(features, ["user_id"])


def build_business_profile_features(businesses: DataFrame) -> DataFrame:
    """Build the six profile features from each business's latest record."""
    features = businesses.select(
        "seq",
        "business_id",
        F.expr("double(review_count) AS business_review_count"),
        F.expr("double(stars) AS business_stars"),
        F.expr("double(is_open) AS is_open"),
        price_range(F.col("attributes")).alias("price_range"),
        coordinate(F.col("latitude")).alias("latitude"),
        coordinate(F.col("longitude")).alias("longitude"),
    )
    return get_latest_per_key(features, ["business_id"])


def build_all_business_features(
    metadata: MetadataTables, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build all 14 features for each business that appears in any of the five sources."""
    sources = [
        activity.review_stats(metadata.reviews, as_of),
        build_business_profile_features(metadata.businesses),
        activity.aggregate_checkins(metadata.checkins),
        activity.aggregate_tips(metadata.tips, as_of),
        activity.count_photos(metadata.photos),
    ]
    return full_outer_join_all("business_id", sources).selectExpr(
        "business_id",
        *REVIEW_FEATURES,
        *PROFILE_FEATURES,
        *activity.VISIT_DEFAULT_EXPRS,
    )


@dataclass(frozen=True)
class FeatureTables:
    """The user and business feature tables, and the reference date for their age features."""

    users: DataFrame
    businesses: DataFrame
    as_of: date

    @classmethod
    def derive(
        cls, metadata: MetadataTables, as_of: date = AS_OF_DATE
    ) -> FeatureTables:
        """Build both tables lazily from the metadata."""
        users = build_user_features(metadata.user_profiles, as_of)
        return cls(users, build_all_business_features(metadata, as_of), as_of)

    def stored(self) -> FeatureTables:
        """Materialize both tables, for jobs that read them repeatedly."""
        tables = map_concurrently(
            self.users.sparkSession, materialize, (self.users, self.businesses)
        )
        return FeatureTables(*tables, self.as_of)

    def attach_users(self, df: DataFrame) -> DataFrame:
        """Add the user features as 32-bit floats; they are null for users without a profile."""
        cast_exprs = (f"float({name}) AS {name}" for name in USER_FEATURES)
        joined = lookup_join(
            df, self.users.selectExpr("user_id", *cast_exprs), "user_id"
        )
        return joined.selectExpr(*df.columns, *USER_FEATURES)

    def attach_businesses(self, df: DataFrame) -> DataFrame:
        """Add the business features as 32-bit floats; unknown businesses default to no visits."""
        cast_exprs = (f"float({name}) AS {name}" for name in BUSINESS_FEATURES)
        joined = lookup_join(df, self.businesses, "business_id").selectExpr(
            *df.columns,
            *REVIEW_FEATURES,
            *PROFILE_FEATURES,
            *activity.VISIT_DEFAULT_EXPRS,
        )
        return joined.selectExpr(*df.columns, *cast_exprs)

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add all 32 features, in vector order, to rows with a ``user_id`` and ``business_id``."""
        joined = self.attach_users(self.attach_businesses(pairs))
        return joined.selectExpr(*pairs.columns, *FEATURES)
