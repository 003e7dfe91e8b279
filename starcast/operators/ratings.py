"""Views of the rating history: latest ratings, means, adjacency lists and cold starts.

Rows with null stars are not counted as ratings. Means include every rating, even superseded ones;
everything else uses only the latest rating per user and business.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.weights import DEFAULT_RATING
from starcast.operators.joins import lookup_join
from starcast.operators.keyed import collect_sorted_lists
from starcast.schema import PAIR_KEY
from starcast.storage import materialize


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the ratings or labelled pairs in ``df``: the rows with non-null ``stars``."""
    return df.filter("stars IS NOT NULL")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and business, with its ``seq`` and the version count."""
    return (
        filter_labelled(ratings)
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("max_by(stars, seq) AS stars"),
            F.expr("max(seq) AS last_seq"),
            F.expr("count(*) AS n_versions"),
        )
    )


def filter_by_raters_of(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return all ratings by the raters of ``businesses``, without shuffling if they are few."""
    raters = (
        lookup_join(ratings, businesses, "business_id", "semi")
        .select("user_id")
        .distinct()
    )
    return lookup_join(ratings, materialize(raters), "user_id", "semi")


def compute_global_mean(ratings: DataFrame) -> float:
    """Return the mean of all ratings, or the default rating if there are none."""
    mean = ratings.agg(F.avg("stars")).first()[0]
    return DEFAULT_RATING if mean is None else mean


def compute_mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Return the rating count and mean per ``key``, the user or business id column."""
    return (
        filter_labelled(ratings)
        .groupBy(key)
        .agg(F.expr("count(*) AS n_ratings"), F.expr("avg(stars) AS mean_rating"))
    )


def collect_linked_ids(
    ratings: DataFrame,
    key: str,
    id_col: str,
    count_col: str,
    max_entries: int | None = None,
) -> DataFrame:
    """Build an adjacency list per ``key``: the sorted distinct ``id_col`` values and their count.

    Lists are returned whole or in chunks of ``max_entries``. This is an export format; no other
    operator depends on it.
    """
    lists = collect_sorted_lists(
        filter_labelled(ratings).select(*PAIR_KEY).distinct(),
        [key],
        [id_col],
        max_entries,
    )
    return lists.selectExpr(
        *lists.columns[:-1],
        f"bigint(size(entries)) AS {count_col}",
        f"entries.{id_col} AS {id_col}s",
    )


def build_rating_vectors(
    ratings: DataFrame, max_entries: int | None = None
) -> DataFrame:
    """Return each user's latest ratings as parallel arrays sorted by business, whole or chunked."""
    lists = collect_sorted_lists(
        current_ratings(ratings), ["user_id"], ["business_id", "stars"], max_entries
    )
    return lists.selectExpr(
        *lists.columns[:-1],
        "bigint(size(entries)) AS n_businesses",
        "entries.business_id AS business_ids",
        "entries.stars AS stars",
    )


def fallback_rating(entity_mean: Column, pivot_mean: Column) -> Column:
    """Return the cold-start prediction, or null if both the entity and the pivot have ratings.

    The entity is the side that collaborative filtering compares and the pivot is the other side.
    A null mean indicates an id without ratings.
    """
    return F.when(pivot_mean.isNull(), DEFAULT_RATING).when(
        entity_mean.isNull(), pivot_mean
    )


def with_rating_stats(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the rating count and mean of each pair's user and business; null if they have none."""
    for side in ("user", "business"):
        means = compute_mean_ratings(ratings, f"{side}_id")
        pairs = lookup_join(
            pairs, means.toDF(f"{side}_id", f"{side}_n", f"{side}_mean"), f"{side}_id"
        )
    return pairs


def flag_cold_starts(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Flag whether each id has ratings, and add the user-based and item-based fallbacks."""
    user_mean = F.col("user_mean")
    business_mean = F.col("business_mean")
    return with_rating_stats(pairs, ratings).select(
        *pairs.columns,
        user_mean.isNotNull().alias("user_known"),
        business_mean.isNotNull().alias("business_known"),
        fallback_rating(user_mean, business_mean).alias("user_cf_fallback"),
        fallback_rating(business_mean, user_mean).alias("item_cf_fallback"),
    )
