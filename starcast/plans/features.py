"""Jobs that build the feature tables and the model's training and scoring matrices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.text import AS_OF_DATE
from starcast.operators import activity, feature_statistics, features
from starcast.operators.features import FeatureTables
from starcast.operators.ratings import filter_labelled
from starcast.operators.scaling import Scaler
from starcast.plans.filtering import load_unlabelled_pairs
from starcast.schema import PAIR_KEY
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_metadata, read_table
from starcast.storage import new_shared_path


def load_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> FeatureTables:
    """Lazily derive the user and business features from the tables in ``data_dir``."""
    return FeatureTables.derive(read_metadata(spark, data_dir), as_of)


def user_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build the 18 user features: activity, votes, compliments and account age."""
    return features.build_user_features(
        read_table(spark, data_dir, "user_profiles"), as_of
    )


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six business profile features, with defaults for missing price and coordinates."""
    return features.build_business_profile_features(
        read_table(spark, data_dir, "businesses")
    )


def review_stats(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compute the review count, mean votes and mean review age per business."""
    return activity.review_stats(read_table(spark, data_dir, "reviews"), as_of)


def tip_stats(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compute each business's tip count and the age of its first tip in input order."""
    return activity.aggregate_tips(read_table(spark, data_dir, "tips"), as_of)


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photo records per business."""
    return activity.count_photos(read_table(spark, data_dir, "photos"))


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the check-ins over all weekly time slots in each business's latest record."""
    return activity.aggregate_checkins(read_table(spark, data_dir, "checkins"))


def checkin_tip_extra_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build candidate features for busy slots, weekend share, peak hour and recent tips.

    These are not among the model's 32 features.
    """
    checkins, tips = (
        read_table(spark, data_dir, name) for name in ("checkins", "tips")
    )
    return activity.compute_visit_patterns(checkins, tips, as_of)


def business_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Overwrite the table of all 14 business features and read it back."""
    table = StoredTable(spark, output or new_shared_path(spark, "business-features"))
    table.replace(
        features.build_all_business_features(read_metadata(spark, data_dir), as_of)
    )
    return table.read()


def training_feature_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return every labelled rating with its stars and 32 features as 32-bit floats."""
    ratings = filter_labelled(read_table(spark, data_dir, "ratings"))
    labelled = ratings.selectExpr("seq", *PAIR_KEY, "float(stars) AS stars")
    return load_features(spark, data_dir, as_of).attach(labelled)


def scoring_feature_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return every scoring pair with its 32 unscaled features, for inspection or another model."""
    return load_features(spark, data_dir, as_of).attach(
        load_unlabelled_pairs(spark, data_dir)
    )


def feature_ranges(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compute each feature's min and max over the training rows, as used to fit the scaler."""
    ratings = read_table(spark, data_dir, "ratings")
    return feature_statistics.compute_feature_ranges(
        ratings, load_features(spark, data_dir, as_of)
    )


def scaled_scoring_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return every scoring pair with its 32 features, min-max scaled by the training ranges."""
    tables = load_features(spark, data_dir, as_of).stored()
    ranges = feature_statistics.compute_feature_ranges(
        read_table(spark, data_dir, "ratings"), tables
    )
    return Scaler.from_table(ranges).transform(
        tables.attach(load_unlabelled_pairs(spark, data_dir))
    )
