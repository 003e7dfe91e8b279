"""Collaborative filtering: predict a rating from the most similar entities that rated the pivot.

A *request* is a distinct pair to score whose entity and pivot both have ratings. Every rater of
the pivot is a candidate, including the entity itself. The prediction is the weighted mean of the
stars of the candidates with the highest signed weights. Negative weights apply to raw stars, so a
prediction can be negative; it is not clipped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.weights import DEFAULT_RATING, mean_similarity_weight, rank_key
from starcast.operators import class_search, similarity
from starcast.operators.circles import NeighbourPools
from starcast.operators.joins import (
    SMALL_JOIN_THRESHOLD,
    TILE_PAIRS,
    grouped_lookup_join,
    lookup_join,
    tiled_join,
)
from starcast.operators.keyed import get_top_k_per_key
from starcast.operators.meetings import HAS_MIN_OVERLAP, to_directed_pairs
from starcast.operators.rater_classes import (
    RaterClasses,
    build_classes_if_cheaper,
    group_raters,
)
from starcast.operators.rating_index import RatingIndex
from starcast.operators.ratings import fallback_rating
from starcast.operators.shortlist import build_shortlist
from starcast.operators.similarity import UNORDERED_PAIR
from starcast.schema import PAIR_KEY
from starcast.storage import materialize, materialize_with_metrics

# Default number of neighbours used for a prediction.
DEFAULT_NEIGHBOURS = 10

REQUEST_KEYS = ("entity", "pivot")

# Relative cost per row: the history scan needs one more shuffle than the self-join.
HISTORY_SCAN_COST = 2
# Rough estimate of the correlations each rating adds to its entity. Only used to size tasks.
CORRELATIONS_PER_RATING = 8


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds for resolving requests from a shortlist instead of scoring every candidate.

    A request falls back to a full scan unless its shortlist provably contains its top neighbours,
    so these settings affect only performance, not results.

    Attributes:
        min_raters, min_requests: counts a pivot must exceed to qualify for shortlist search.
        min_candidates: total candidate count that qualifying pivots must exceed for shortlists to
            be worthwhile.
        hot_raters: rater count at or above which a pivot's raters are searched by class. By default
            this is decided from the join sizes.
        max_paired: maximum number of candidates to shuffle as pairs; above it, neighbour pools are
            used.
    """

    min_raters: int = 500
    min_requests: int = 500
    min_candidates: int = 2 * SMALL_JOIN_THRESHOLD
    hot_raters: int | None = None
    max_paired: int = TILE_PAIRS


EXACT_SEARCH = SearchConfig()


@dataclass(frozen=True)
class Requests:
    """Materialized requests and their size statistics.

    Attributes:
        rows: ``entity`` and ``pivot``, with ``mean``, ``n_pivots`` and ``popularity``.
        n_candidates: the sum of ``popularity``, an upper bound on the number of candidates.
        askers: rows containing every requesting entity, or None if there are so many that it is
            cheaper to compute the correlations of all entities.
    """

    rows: DataFrame
    n_candidates: float
    askers: DataFrame | None


def build_requests(pairs: DataFrame, index: RatingIndex) -> Requests:
    """Build requests from the distinct ``pairs`` whose entity and pivot are both in the index."""
    known_pairs = index.encode(pairs.select(*PAIR_KEY)).filter(
        "entity IS NOT NULL AND pivot IS NOT NULL"
    )
    requests_df = known_pairs.select(*REQUEST_KEYS, "mean", "n_pivots", "popularity")
    return materialize_requests(requests_df.distinct(), index)


def materialize_requests(requests: DataFrame, index: RatingIndex) -> Requests:
    """Materialize request rows and collect their size statistics."""
    requests_df, metrics = materialize_with_metrics(
        requests,
        n_requests="count(*)",
        n_candidates="coalesce(sum(double(popularity)), 0)",
    )
    has_few_requests = metrics["n_requests"] < index.n_entities
    return Requests(
        requests_df,
        metrics["n_candidates"],
        askers=requests_df if has_few_requests else None,
    )


def get_candidates(
    requests: Requests, index: RatingIndex, named: bool = False
) -> DataFrame:
    """Return each eligible rater of a request's pivot as ``neighbour``, with ``stars`` and mean.

    If ``named``, rows have the request's two original ids and ``neighbour_id`` in place of the
    encoded entities. The ids are attached before the join fans out the rows.
    """
    raters = index.cells.filter("eligible").selectExpr(
        "pivot", "entity AS neighbour", "mean AS neighbour_mean", "stars"
    )
    requests_df = requests.rows.select(*REQUEST_KEYS, "mean")
    if named:
        raters = index.name_entities(raters, neighbour="neighbour_id")
        requests_df = index.name_entities(requests_df, entity=index.axis.entity)
        requests_df = lookup_join(
            requests_df, index.pivots.select("pivot", index.axis.pivot), "pivot"
        )
    return tiled_join(requests_df, raters, ["pivot"], at_most=requests.n_candidates)


@dataclass(frozen=True)
class OverlapStrategy:
    """How overlaps are computed: by rater ``classes``, history scan (``walking``) or self-join."""

    classes: RaterClasses | None = None
    walking: bool = False

    @classmethod
    def cheapest(
        cls, requests: Requests, index: RatingIndex, search: SearchConfig = EXACT_SEARCH
    ) -> OverlapStrategy:
        """Choose the strategy with the lowest estimated join cost. All give the same overlaps."""
        if search.hot_raters is not None:
            return cls(group_raters(index, search.hot_raters, requests.askers))
        if index.rater_pairs <= SMALL_JOIN_THRESHOLD:
            return cls()
        row_estimates = similarity.estimate_join_rows(
            index, requests.rows, requests.askers
        )
        min_cost = min(HISTORY_SCAN_COST * row_estimates.walking, row_estimates.meeting)
        # The class strategy scores every candidate of a shortlist pivot that it does not treat as hot.
        shortlist_pivots = (
            requests.rows.filter(f"popularity > {search.min_raters}")
            .groupBy("pivot")
            .agg(
                F.expr("count(*) AS n_requests"),
                F.expr("double(sum(popularity)) n_candidates"),
            )
            .filter(f"n_requests > {search.min_requests}")
        )
        classes = build_classes_if_cheaper(
            index, requests.askers, min_cost, shortlist_pivots
        )
        return cls(classes, walking=min_cost < row_estimates.meeting)

    def overlaps(self, requests: Requests, index: RatingIndex) -> DataFrame:
        """Compute overlaps covering at least every pair of requesting entity and candidate."""
        if self.classes is not None:
            candidate_pairs = get_candidates(requests, index).selectExpr(
                *UNORDERED_PAIR
            )
            return self.classes.overlaps(candidate_pairs.distinct())
        if self.walking:
            return similarity.compute_pair_overlaps(
                index, get_candidates(requests, index)
            )
        return similarity.overlaps(index, requests.askers)


def compute_required_overlaps(
    requests: Requests, index: RatingIndex, search: SearchConfig = EXACT_SEARCH
) -> DataFrame:
    """Compute at least the overlaps that ``requests`` need, using the cheapest strategy."""
    return OverlapStrategy.cheapest(requests, index, search).overlaps(requests, index)


def select_top_candidates(
    candidates: DataFrame, weights: DataFrame, k: int
) -> DataFrame:
    """Return each request's top ``k`` candidates by correlation, falling back to mean similarity."""
    fallback_weight = mean_similarity_weight(
        F.col("mean"), F.col("neighbour_mean")
    ).alias("closeness")
    candidate_pairs = candidates.select(
        *REQUEST_KEYS, "stars", fallback_weight, *map(F.expr, UNORDERED_PAIR)
    )
    weighted_candidates = lookup_join(candidate_pairs, weights, ["a", "b"]).selectExpr(
        *REQUEST_KEYS,
        "if(entity = a, b, a) AS neighbour",
        "coalesce(weight, closeness) AS weight",
        "stars",
    )
    return _rank_top_k(weighted_candidates, k)


def top_neighbours(
    requests: Requests,
    index: RatingIndex,
    k: int = DEFAULT_NEIGHBOURS,
    search: SearchConfig = EXACT_SEARCH,
) -> DataFrame:
    """Return each request's top ``k`` candidates, with ``neighbour_rank``, ``weight`` and ``stars``."""
    if requests.askers is not None:
        index = index.around(requests.rows)
    index = index.for_top(k)
    strategy = OverlapStrategy.cheapest(requests, index, search)
    if (
        strategy.classes is None
        and not strategy.walking
        and requests.n_candidates > search.max_paired
    ):
        return _find_neighbours_from_pools(requests, index, k, search)
    if strategy.classes is None:
        return _find_neighbours_from_candidates(requests, index, strategy, k, search)
    hot_pivots = materialize(strategy.classes.cells.select("pivot").distinct())
    hot_requests, non_hot_requests = (
        lookup_join(requests.rows, hot_pivots, "pivot", how) for how in ("semi", "anti")
    )
    non_hot_neighbours = _find_neighbours_from_candidates(
        materialize_requests(non_hot_requests, index), index, strategy, k, search
    )
    return non_hot_neighbours.unionByName(
        class_search.find_top_raters(hot_requests, strategy.classes, k)
    )


def compute_weighted_ratings(
    neighbours: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Return each request's weighted mean rating, with one column per neighbourhood size.

    ``sizes`` maps each output column name to the number of neighbours to use.
    """

    def build_weighted_mean_expr(k: int) -> str:
        weight = f"if(neighbour_rank <= {k}, weight, NULL)"
        mean = f"try_divide(sum({weight} * stars), sum(abs({weight})))"
        # Clamp the mean, as floating-point error could push an average of 5-star ratings above 5.
        clamped_mean = f"greatest(least({mean}, max(abs(stars))), -max(abs(stars)))"
        return f"if(sum(abs({weight})) = 0, {DEFAULT_RATING}D, {clamped_mean})"

    mean_cols = [
        F.expr(f"{build_weighted_mean_expr(k)} AS {name}") for name, k in sizes.items()
    ]
    return neighbours.groupBy(*REQUEST_KEYS).agg(*mean_cols)


def attach_predictions(
    pairs: DataFrame, index: RatingIndex, scores: DataFrame
) -> DataFrame:
    """Join ``scores`` onto ``pairs``, using the fallback rating where a pair has no score."""
    fallback = fallback_rating(F.col("mean"), F.col("pivot_mean"))
    score_cols = [name for name in scores.columns if name not in REQUEST_KEYS]
    return lookup_join(index.encode(pairs), scores, REQUEST_KEYS).select(
        *pairs.columns, *(F.coalesce(name, fallback).alias(name) for name in score_cols)
    )


def predict(
    pairs: DataFrame,
    index: RatingIndex,
    k: int = DEFAULT_NEIGHBOURS,
    column: str = "prediction",
    search: SearchConfig = EXACT_SEARCH,
) -> DataFrame:
    """Add a prediction based on ``k`` neighbours to every row of ``pairs``."""
    return predict_for_sizes(pairs, index, {column: k}, search)


def predict_for_sizes(
    pairs: DataFrame,
    index: RatingIndex,
    sizes: Mapping[str, int],
    search: SearchConfig = EXACT_SEARCH,
) -> DataFrame:
    """Add one prediction column for each named neighbourhood size, from a single search."""
    index = index.for_pairs(pairs)
    neighbours = top_neighbours(
        build_requests(pairs, index), index, max(sizes.values()), search
    )
    return attach_predictions(pairs, index, compute_weighted_ratings(neighbours, sizes))


def _find_neighbours_from_pools(
    requests: Requests, index: RatingIndex, k: int, search: SearchConfig
) -> DataFrame:
    """Find each request's top ``k`` neighbours using neighbour pools.

    Gives the same result as ``_find_neighbours_from_candidates``, which is called only for the
    requests that the pools leave unresolved.
    """
    shortlist_pivots = _find_shortlist_pivots(requests, index, search)
    flagged_requests = requests.rows.selectExpr("*", "true AS scanned")
    if shortlist_pivots is not None:
        flagged_requests = lookup_join(
            requests.rows, shortlist_pivots, "pivot"
        ).selectExpr("*", "n_raters IS NULL scanned")
    pools = NeighbourPools.form(
        index,
        flagged_requests.selectExpr("*", "if(scanned, popularity, 0) n_candidates"),
    )
    neighbours = pools.search(flagged_requests, k)
    unresolved = lookup_join(flagged_requests, pools.members, "entity", "anti")
    if shortlist_pivots is None and pools.has_all:
        return neighbours
    if shortlist_pivots is not None:
        neighbours = materialize(neighbours)
        correlations = neighbours.filter("pivot IS NULL").select(
            "entity", "neighbour", "weight"
        )
        shortlist_requests = lookup_join(
            flagged_requests.filter("NOT scanned"), pools.members, "entity", "semi"
        )
        resolved = materialize(
            _resolve_from_shortlist(
                shortlist_requests, shortlist_pivots, index, correlations, k
            )
        )
        neighbours = neighbours.filter("pivot IS NOT NULL").unionByName(resolved)
        unresolved = unresolved.unionByName(
            _get_unresolved_requests(shortlist_requests, resolved)
        )
    unresolved = materialize_requests(unresolved.select(requests.rows.columns), index)
    if not unresolved.n_candidates:
        return neighbours
    fallback_neighbours = _find_neighbours_from_candidates(
        unresolved, index.around(unresolved.rows), OverlapStrategy(), k, search
    )
    return neighbours.unionByName(fallback_neighbours)


def _find_neighbours_from_candidates(
    requests: Requests,
    index: RatingIndex,
    strategy: OverlapStrategy,
    k: int,
    search: SearchConfig,
) -> DataFrame:
    """Find each request's top ``k`` neighbours, pruning candidates only for shortlist pivots."""
    weights = (
        strategy.overlaps(requests, index).filter(HAS_MIN_OVERLAP).drop("n_common")
    )
    shortlist_pivots = _find_shortlist_pivots(requests, index, search)
    if shortlist_pivots is None:
        return _scan_all_candidates(requests, index, weights, k)
    weights = materialize(weights)
    resolved = materialize(
        _resolve_from_shortlist(
            requests.rows, shortlist_pivots, index, to_directed_pairs(weights), k
        )
    )
    unresolved = _get_unresolved_requests(requests.rows, resolved)
    return _scan_all_candidates(
        materialize_requests(unresolved, index), index, weights, k
    ).unionByName(resolved)


def _scan_all_candidates(
    requests: Requests, index: RatingIndex, weights: DataFrame, k: int
) -> DataFrame:
    """Score every candidate and return the top ``k`` for each request.

    For large inputs, an entity's candidates and correlations are co-located in one task, which
    emits only the top ``k`` of each request.
    """
    candidates = get_candidates(requests, index)
    if requests.n_candidates <= TILE_PAIRS:
        return select_top_candidates(candidates, weights, k)
    size_estimates = requests.rows.select("entity", "popularity").union(
        index.cells.select("entity", F.lit(CORRELATIONS_PER_RATING))
    )
    weighted_candidates = grouped_lookup_join(
        candidates, to_directed_pairs(weights), ["entity", "neighbour"], size_estimates
    )
    weight = F.coalesce(
        "weight", mean_similarity_weight(F.col("mean"), F.col("neighbour_mean"))
    )
    return _rank_top_k(
        weighted_candidates.select(
            *REQUEST_KEYS, "neighbour", weight.alias("weight"), "stars"
        ),
        k,
    )


def _find_shortlist_pivots(
    requests: Requests, index: RatingIndex, search: SearchConfig
) -> DataFrame | None:
    """Return the pivots to search by shortlist, with ``n_raters``, or None if not worthwhile."""
    if requests.n_candidates <= search.min_candidates:
        return None
    request_counts = requests.rows.groupBy("pivot").agg(
        F.expr("count(*) AS n_requests")
    )
    rater_counts = (
        index.cells.filter("eligible")
        .groupBy("pivot")
        .agg(F.expr("count(*) AS n_raters"))
    )
    shortlist_pivots, metrics = materialize_with_metrics(
        request_counts.join(rater_counts, "pivot").filter(
            f"n_requests > {search.min_requests} AND n_raters > {search.min_raters}"
        ),
        n_candidates="coalesce(sum(double(n_requests) * n_raters), 0)",
    )
    return shortlist_pivots if metrics["n_candidates"] > search.min_candidates else None


def _rank_top_k(weighted_candidates: DataFrame, k: int) -> DataFrame:
    order_by = [rank_key(F.col("weight")).desc(), "neighbour"]
    return get_top_k_per_key(
        weighted_candidates, REQUEST_KEYS, order_by, k, "neighbour_rank"
    )


def _get_unresolved_requests(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    return requests.join(
        resolved.filter("neighbour_rank = 1"), list(REQUEST_KEYS), "left_anti"
    )


def _resolve_from_shortlist(
    requests: DataFrame,
    shortlist_pivots: DataFrame,
    index: RatingIndex,
    correlations: DataFrame,
    k: int,
) -> DataFrame:
    """Return the neighbours of the requests for ``shortlist_pivots`` that a shortlist can resolve."""
    shortlist_requests = materialize(
        lookup_join(requests, shortlist_pivots, "pivot", "left_semi")
    )
    requesting_entities = shortlist_requests.select("entity").distinct()
    correlations = materialize(
        lookup_join(correlations, requesting_entities, "entity", "left_semi")
    )
    correlation_counts = correlations.groupBy("entity").agg(
        F.expr("count(*) AS n_partners")
    )
    shortlist_requests = lookup_join(shortlist_requests, correlation_counts, "entity")
    # A full scan is cheaper when an entity has more correlations than the pivot has raters.
    eligible_requests = materialize(
        shortlist_requests.filter("coalesce(n_partners, 0) < popularity")
    )
    cells = lookup_join(
        index.cells.filter("eligible"), shortlist_pivots, "pivot", "left_semi"
    )
    top_candidates = _rank_top_k(
        build_shortlist(eligible_requests, cells, correlations, depth=2 * k), k
    )
    is_resolved = F.bool_and(F.col("stars").isNotNull()).over(
        Window.partitionBy(*REQUEST_KEYS)
    )
    return (
        top_candidates.withColumn("decided", is_resolved)
        .filter("decided")
        .drop("decided")
    )
