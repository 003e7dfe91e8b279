"""All-pairs user and business similarity jobs, and similarity-based recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import similarity
from starcast.operators.hit_rates import (
    compute_hit_rates,
    recommend_most_popular,
    get_held_out_likes,
)
from starcast.operators.joins import lookup_join
from starcast.operators.keyed import stack
from starcast.operators.profiling import find_overlapping_entities
from starcast.operators.rater_classes import (
    POPULAR_RATERS,
    build_class_members,
    find_hot_pivots,
)
from starcast.operators.rating_index import BY_BUSINESS, BY_USER, RatingIndex
from starcast.operators.ratings import current_ratings
from starcast.plans.filtering import load_index
from starcast.schema import PAIR_KEY
from starcast.session import map_concurrently
from starcast.sources.tables import read_table
from starcast.storage import materialize

BUSINESS_PAIR_KEY = ("business_a", "business_b")


def build_business_similarity_matrix(
    index: RatingIndex, target_entities: DataFrame | None = None
) -> DataFrame:
    """Compute pairwise correlations by business ID, limited to ``target_entities`` if given."""
    pairs = similarity.compute_correlations(index, target_entities).filter("a < b")
    with_ids = index.name_entities(pairs, a="business_a", b="business_b")
    return with_ids.select(*BUSINESS_PAIR_KEY, "n_common", "weight")


def business_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each business pair with at least two common raters."""
    return build_business_similarity_matrix(load_index(spark, data_dir, BY_BUSINESS))


def similar_businesses_top10(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each business's ``k`` most similar businesses by correlation over common raters."""
    return _find_top_k_similar(load_index(spark, data_dir, BY_BUSINESS), k)


def similar_users_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each user's ``k`` nearest neighbours among all users by rating correlation."""
    return _find_top_k_similar(load_index(spark, data_dir, BY_USER), k)


def similar_users_by_classes(
    spark: SparkSession, data_dir: str, k: int = 10, hot_raters: int = POPULAR_RATERS
) -> DataFrame:
    """Find similar users with a bounded, class-based search of all popular businesses' raters.

    The result matches ``similar_users_top10``, which switches to this strategy automatically when
    it eliminates most of the work.
    """
    return _find_top_k_similar(load_index(spark, data_dir, BY_USER), k, hot_raters)


def user_taste_classes(
    spark: SparkSession, data_dir: str, hot_raters: int = POPULAR_RATERS
) -> DataFrame:
    """Group users who gave identical ratings to the same popular businesses.

    Each class is identified by its minimum user ID. Large classes that span many businesses
    suggest coordinated accounts.
    """
    index = load_index(spark, data_dir, BY_USER)
    # Use a constant anchor so that classes depend only on the ratings of popular businesses.
    unanchored_cells = index.cells.withColumns(
        {"anchor": F.lit(0), "anchor_stars": F.lit(0)}
    )
    hot_cells = materialize(
        lookup_join(
            unanchored_cells, find_hot_pivots(index, hot_raters), "pivot", "semi"
        )
    )
    members = build_class_members(hot_cells)
    business_counts = hot_cells.groupBy(F.col("entity").alias("kin")).agg(
        F.expr("count(*) AS n_businesses")
    )
    class_sizes = (
        members.groupBy("kin")
        .agg(F.expr("count(*) AS n_users"))
        .join(business_counts, "kin")
    )
    with_ids = index.name_entities(
        lookup_join(members, class_sizes, "kin"), entity="user_id", kin="class_id"
    )
    return with_ids.select("user_id", "class_id", "n_users", "n_businesses")


def recommend_item_cf_top10(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend ``k`` unrated businesses per user that are similar to those they rated highly."""
    index = load_index(spark, data_dir, BY_BUSINESS)
    recommendations = index.name_entities(
        similarity.recommend_similar(index, k), neighbour="business_id"
    )
    return index.name_pivots(recommendations).select(
        "user_id", "list_rank", "business_id", "n_sources", "prediction"
    )


def recommendation_hit_rates(
    spark: SparkSession, data_dir: str, list_sizes: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compare the hit rates of item-based CF and a popularity baseline on held-out likes."""
    rated_pairs = materialize(
        current_ratings(read_table(spark, data_dir, "ratings")).select(*PAIR_KEY)
    )
    held_out_likes = materialize(
        get_held_out_likes(read_table(spark, data_dir, "score_pairs"), rated_pairs)
    )
    recommenders = {
        "item_cf": lambda: recommend_item_cf_top10(spark, data_dir, max(list_sizes)),
        "popular": lambda: recommend_most_popular(rated_pairs, max(list_sizes)),
    }

    def evaluate_recommender(name: str) -> DataFrame:
        return compute_hit_rates(
            recommenders[name](), held_out_likes, list_sizes
        ).selectExpr(f"'{name}' AS recommender", "*")

    return stack(map_concurrently(spark, evaluate_recommender, recommenders))


def approx_overlapping_businesses(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5
) -> DataFrame:
    """Find business pairs whose rater sets have a high Jaccard similarity.

    These may be duplicate listings or businesses rated by a closed group of users.
    """
    index = load_index(spark, data_dir, BY_BUSINESS)
    pairs = find_overlapping_entities(index, min_jaccard)
    with_ids = index.name_entities(pairs, a="business_a", b="business_b")
    return with_ids.select(*BUSINESS_PAIR_KEY, "n_common", "jaccard")


def _find_top_k_similar(
    index: RatingIndex, k: int, hot_raters: int | None = None
) -> DataFrame:
    entity_column = index.axis.entity
    neighbours = similarity.most_similar(index, k, hot_raters)
    with_ids = index.name_entities(
        neighbours, entity=entity_column, neighbour="similar_id"
    )
    return with_ids.select(
        entity_column, "list_rank", "similar_id", "n_common", "weight"
    )
