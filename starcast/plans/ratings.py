"""Jobs that aggregate the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.components import find_connected_components
from starcast.operators.ratings import (
    flag_cold_starts,
    current_ratings,
    collect_linked_ids,
    compute_mean_ratings,
    build_rating_vectors,
)
from starcast.sources.tables import read_table

# Jobs that accept ``max_entries`` split longer lists into numbered chunks.
MAX_LIST_ENTRIES = 1000


def current_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and the rating count for each user-business pair."""
    return current_ratings(read_table(spark, data_dir, "ratings"))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count and mean rating, which reflects their rating bias."""
    return compute_mean_ratings(read_table(spark, data_dir, "ratings"), "user_id")


def business_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating count and mean, the fallback prediction for new users."""
    return compute_mean_ratings(read_table(spark, data_dir, "ratings"), "business_id")


def user_rating_vectors(
    spark: SparkSession, data_dir: str, max_entries: int | None = None
) -> DataFrame:
    """Return each user's rating vector as sorted business IDs and their corresponding ratings."""
    return build_rating_vectors(read_table(spark, data_dir, "ratings"), max_entries)


def user_business_sets(
    spark: SparkSession, data_dir: str, max_entries: int | None = MAX_LIST_ENTRIES
) -> DataFrame:
    """Return the sorted set of businesses each user rated, e.g. to exclude them from a feed."""
    ratings = read_table(spark, data_dir, "ratings")
    return collect_linked_ids(
        ratings, "user_id", "business_id", "n_businesses", max_entries
    )


def business_rater_sets(
    spark: SparkSession, data_dir: str, max_entries: int | None = None
) -> DataFrame:
    """Return the sorted set of users who rated each business, i.e. the candidate neighbours."""
    ratings = read_table(spark, data_dir, "ratings")
    return collect_linked_ids(
        ratings, "business_id", "user_id", "n_raters", max_entries
    )


def cold_start_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pairs whose user or business has no ratings and add their CF fallback predictions."""
    pairs = read_table(spark, data_dir, "score_pairs").drop("stars")
    return flag_cold_starts(pairs, read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-business rating graph."""
    return find_connected_components(read_table(spark, data_dir, "ratings"))
