"""Approximate collaborative filtering that scores a bounded number of raters per popular pivot.

The best neighbours usually have a mean rating close to the entity's or share several pivots with
it, so only those candidates are scored, each with its exact weight. Whether the approximation
applies depends only on the pivot's rater count, so requests are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import filtering, similarity
from starcast.operators.filtering import DEFAULT_NEIGHBOURS, REQUEST_KEYS
from starcast.operators.joins import lookup_join
from starcast.operators.keyed import get_top_k_per_key
from starcast.operators.meetings import HAS_MIN_OVERLAP
from starcast.operators.rating_index import RatingIndex
from starcast.operators.shortlist import nearest_by_mean
from starcast.storage import materialize

# Pivots with up to this many raters use the exact search.
MAX_RATERS = 200
# Besides the roughly 4 * k raters nearest by mean, a shortlist includes this many raters that
# co-occur most often with the entity. Co-occurrence is counted on the same number of the entity's
# least popular pivots.
N_COOCCURRING_NEIGHBOURS = 60


def predict(
    pairs: DataFrame,
    index: RatingIndex,
    k: int = DEFAULT_NEIGHBOURS,
    max_raters: int = MAX_RATERS,
) -> DataFrame:
    """Add the pivot's ``n_raters`` and a ``prediction`` to every row of ``pairs``."""
    rater_counts = materialize(
        index.cells.groupBy("pivot").agg(F.expr("count(*) AS n_raters"))
    )
    popular_pivots = rater_counts.filter(f"n_raters > {max_raters}")
    requests = filtering.build_requests(pairs, index)
    exact_requests = filtering.materialize_requests(
        lookup_join(requests.rows, popular_pivots, "pivot", "anti"), index
    )
    candidates = materialize(
        shortlist_candidates(
            lookup_join(requests.rows, popular_pivots, "pivot", "semi"), index, k
        )
    )
    weights = similarity.compute_pair_overlaps(index, candidates).filter(
        HAS_MIN_OVERLAP
    )
    neighbours = filtering.top_neighbours(exact_requests, index, k).unionByName(
        filtering.select_top_candidates(candidates, weights, k)
    )
    scores = filtering.compute_weighted_ratings(neighbours, {"prediction": k})
    pairs_with_counts = lookup_join(
        pairs, index.name_pivots(rater_counts), index.axis.pivot
    ).fillna(0, "n_raters")
    return filtering.attach_predictions(
        pairs_with_counts.select(*pairs.columns, "n_raters"), index, scores
    )


def shortlist_candidates(requests: DataFrame, index: RatingIndex, k: int) -> DataFrame:
    """Select each request's candidate neighbours by mean rating and by co-occurrence."""
    pivot_ratings = materialize(
        lookup_join(index.cells, requests.select("pivot").distinct(), "pivot", "semi")
    )
    raters = pivot_ratings.selectExpr(
        "pivot", "entity AS neighbour", "mean AS neighbour_mean", "stars"
    )
    cooccurring = requests.join(_count_cooccurrences(requests, index), "entity")
    cooccurring = lookup_join(cooccurring, raters, ["pivot", "neighbour"], "inner")
    top_cooccurring = get_top_k_per_key(
        cooccurring,
        REQUEST_KEYS,
        [F.desc("n_met"), "neighbour"],
        N_COOCCURRING_NEIGHBOURS,
        "place",
    )
    nearest = nearest_by_mean(requests, pivot_ratings, k).filter("stars IS NOT NULL")
    columns = (*REQUEST_KEYS, "mean", "neighbour", "neighbour_mean", "stars")
    return nearest.select(*columns).union(top_cooccurring.select(*columns)).distinct()


def _count_cooccurrences(requests: DataFrame, index: RatingIndex) -> DataFrame:
    """Count each requesting entity's co-occurrences per ``neighbour`` on its least popular pivots."""
    small_pivots = index.pivots.filter(f"popularity <= {MAX_RATERS}")
    entity_ratings = lookup_join(
        index.cells, requests.select("entity").distinct(), "entity", "semi"
    )
    entity_ratings = lookup_join(entity_ratings, small_pivots, "pivot", "inner")
    least_popular = get_top_k_per_key(
        entity_ratings,
        ["entity"],
        ["popularity", index.axis.pivot],
        N_COOCCURRING_NEIGHBOURS,
        "place",
    )
    raters = index.cells.selectExpr("pivot", "entity AS neighbour")
    grouped_pairs = least_popular.join(raters, "pivot").groupBy("entity", "neighbour")
    return grouped_pairs.agg(F.expr("count(*) AS n_met"))
