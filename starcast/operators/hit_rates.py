"""Offline evaluation of recommendation lists against held-out likes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.keyed import with_running_total, get_top_k_per_key
from starcast.operators.ratings import current_ratings
from starcast.schema import PAIR_KEY
from starcast.storage import materialize

MIN_LIKED_STARS = 4


def get_held_out_likes(pairs: DataFrame, rated_pairs: DataFrame) -> DataFrame:
    """Return likes not in ``rated_pairs``, for users who appear there, with each user's ``n_liked``."""
    likes = (
        current_ratings(pairs)
        .filter(f"stars >= {MIN_LIKED_STARS}")
        .join(rated_pairs, list(PAIR_KEY), "anti")
    )
    likes = lookup_join(
        likes.select(*PAIR_KEY),
        rated_pairs.select("user_id").distinct(),
        "user_id",
        "semi",
    )
    return lookup_join(
        likes, likes.groupBy("user_id").agg(F.expr("count(*) AS n_liked")), "user_id"
    )


def recommend_most_popular(rated_pairs: DataFrame, k: int) -> DataFrame:
    """Recommend to each user the ``k`` most-rated businesses that they have not rated.

    ``rated_pairs`` must be distinct. For a user with n ratings, only the n + k most popular
    businesses need to be considered, so the cost is linear.
    """
    rater_counts = rated_pairs.groupBy("business_id").agg(
        F.expr("count(*) AS n_raters")
    )
    ranked_businesses = with_running_total(
        rater_counts, [F.desc("n_raters"), "business_id"], F.lit(1), "place"
    )
    candidate_ranks = rated_pairs.groupBy("user_id").agg(
        F.expr(f"explode(sequence(1, count(*) + {k})) AS place")
    )
    unrated = lookup_join(
        candidate_ranks, materialize(ranked_businesses), "place", "inner"
    ).join(rated_pairs, list(PAIR_KEY), "anti")
    return get_top_k_per_key(unrated, ["user_id"], ["place"], k, "list_rank").select(
        *PAIR_KEY, "list_rank"
    )


def compute_hit_rates(
    recommendations: DataFrame, likes: DataFrame, list_sizes: Sequence[int]
) -> DataFrame:
    """Return the hit count, hit rate, mean recall and coverage for each ``list_size``."""
    n_users = likes.select("user_id").distinct().count()

    def build_metrics_expr(size: int) -> str:
        is_hit = f"list_rank <= {size} AND n_liked IS NOT NULL"
        return f"""struct(
            {size} AS list_size, {n_users}L AS n_users, count_if({is_hit}) AS n_hits,
            try_divide(count(DISTINCT user_id) FILTER (WHERE {is_hit}), {n_users}) AS hit_rate,
            try_divide(coalesce(sum(1 / n_liked) FILTER (WHERE {is_hit}), 0), {n_users})
                AS mean_recall,
            count(DISTINCT business_id) FILTER (WHERE list_rank <= {size}) AS n_covered)"""

    joined = recommendations.join(likes, list(PAIR_KEY), "left")
    metrics = joined.selectExpr(
        f"array({', '.join(map(build_metrics_expr, list_sizes))}) AS reports"
    )
    return metrics.selectExpr("inline(reports)")
