"""Data quality and feature profiling reports for validating a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import feature_statistics, profiling
from starcast.plans.features import load_features
from starcast.plans.filtering import load_unlabelled_pairs
from starcast.sources.tables import read_table

# Maps each profile table to its key column and the tables that reference it.
_FOREIGN_KEY_REFERENCES = {
    "user_profiles": ("user_id", ("ratings", "score_pairs")),
    "businesses": (
        "business_id",
        ("ratings", "score_pairs", "reviews", "checkins", "tips", "photos"),
    ),
}


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's orphan rows and IDs, which have no profile and will get null features."""
    user_report, business_report = (
        profiling.build_orphan_report(
            read_table(spark, data_dir, profile_table),
            key,
            {name: read_table(spark, data_dir, name) for name in referencing_tables},
        )
        for profile_table, (key, referencing_tables) in _FOREIGN_KEY_REFERENCES.items()
    )
    return user_report.union(business_report)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and approximate distinct reviewer count for each business."""
    return profiling.estimate_distinct_reviewers(read_table(spark, data_dir, "reviews"))


def approx_heavy_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses with at least 0.05% of all reviews, which are the hot keys in joins."""
    return profiling.find_heavy_hitters(read_table(spark, data_dir, "reviews"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each training feature to reveal long-tailed distributions."""
    ratings = read_table(spark, data_dir, "ratings")
    return feature_statistics.compute_feature_quantiles(
        ratings, load_features(spark, data_dir)
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift of each feature between the training rows and the pairs to score."""
    ratings = read_table(spark, data_dir, "ratings")
    pairs = load_unlabelled_pairs(spark, data_dir)
    return feature_statistics.compute_feature_drift(
        ratings, pairs, load_features(spark, data_dir).stored()
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each feature and the training label, ``stars``."""
    ratings = read_table(spark, data_dir, "ratings")
    return feature_statistics.compute_label_correlations(
        ratings, load_features(spark, data_dir).stored()
    )
