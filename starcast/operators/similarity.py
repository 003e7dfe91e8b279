"""Pearson similarity between entities, avoiding a self-join on the most popular pivots.

Entities are compared with a self-join on pivot (``meetings``). A single hot pivot adds no rows to
that join, but a second one does. In that case, if only some pairs are needed, it is cheaper to scan
the shorter rating history of each pair (``compute_pair_overlaps``). If many are needed, the raters
are grouped and compared by class (``rater_classes``). All three strategies give the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starcast.functions.weights import mean_similarity_weight, rank_key
from starcast.operators import class_search, meetings
from starcast.operators.joins import grouped_lookup_join, lookup_join, tiled_join
from starcast.operators.keyed import collect_sorted_lists, get_top_k_per_key
from starcast.operators.meetings import (
    HAS_MIN_OVERLAP,
    PEARSON_SUM_EXPRS,
    to_directed_pairs,
)
from starcast.operators.rater_classes import build_classes_if_cheaper, group_raters
from starcast.operators.rating_index import RatingIndex
from starcast.storage import materialize

UNORDERED_PAIR = ("least(entity, neighbour) AS a", "greatest(entity, neighbour) AS b")


def estimate_join_rows(
    index: RatingIndex, requests: DataFrame, target_entities: DataFrame | None
) -> Row:
    """Estimate the join size of each strategy for computing overlaps.

    ``meeting`` is the number of rows ``overlaps`` would join for ``target_entities``. ``walking``
    is an upper bound on the rows ``compute_pair_overlaps`` would join for all candidates of
    ``requests``.
    """
    rater_stats = (
        meetings.flag_cells(index, target_entities)
        .groupBy("pivot")
        .agg(
            F.expr(meetings.SELF_JOIN_ROWS_EXPR).alias("meeting"),
            F.expr("double(count_if(eligible)) AS n_raters"),
            F.expr("double(sum(if(eligible, n_pivots, 0))) AS rater_pivots"),
        )
    )
    request_stats = requests.groupBy("pivot").agg(
        F.expr("count(*) AS n_askers"), F.expr("sum(n_pivots) AS asker_pivots")
    )
    scan_rows_expr = "coalesce(sum(least(n_askers * rater_pivots, n_raters * asker_pivots)), 0) AS walking"
    pivot_stats = rater_stats.join(request_stats, "pivot", "left")
    return pivot_stats.selectExpr(
        "coalesce(sum(meeting), 0) AS meeting", scan_rows_expr
    ).first()


def overlaps(index: RatingIndex, target_entities: DataFrame | None = None) -> DataFrame:
    """Compute ``n_common`` and the Pearson ``weight`` for entity pairs ``a <= b``.

    Pairs that share only their anchor pivot are omitted. If ``target_entities`` (a DataFrame with
    an ``entity`` column) is given, only pairs that include one of those entities are computed.
    """
    return meetings.finalize_overlaps(
        meetings.compute_co_rating_sums(index, target_entities)
    )


def compute_pair_overlaps(index: RatingIndex, candidate_pairs: DataFrame) -> DataFrame:
    """Compute ``n_common`` and the Pearson ``weight`` for the given pairs only.

    ``candidate_pairs`` has ``entity`` and ``neighbour`` columns. Pairs with no overlap are omitted.
    """
    pairs = materialize(candidate_pairs.selectExpr(*UNORDERED_PAIR).distinct())
    agg_exprs = (
        F.expr(sum_expr).alias(name) for name, sum_expr in PEARSON_SUM_EXPRS.items()
    )
    co_ratings = get_co_ratings(index, pairs.toDF("entity", "neighbour")).toDF(
        "a", "b", "pivot", "x", "y"
    )
    sums = co_ratings.groupBy("a", "b").agg(F.expr("count(*) AS n_common"), *agg_exprs)
    return meetings.with_pearson(sums)


def compute_correlations(
    index: RatingIndex, target_entities: DataFrame | None = None
) -> DataFrame:
    """Return only the pairs ``a <= b`` that share enough pivots for a correlation."""
    return overlaps(index, target_entities).filter(HAS_MIN_OVERLAP)


def compute_pair_weights(
    index: RatingIndex, pairs: DataFrame, pair_overlaps: DataFrame, named: bool = False
) -> DataFrame:
    """Weight each pair ``a <= b`` by its correlation, falling back to mean-rating similarity.

    ``pair_overlaps`` must hold the overlaps of at least these pairs. If ``named`` is set, the
    original ids replace the encoded ones.
    """
    pairs = pairs.join(pair_overlaps, ["a", "b"], "left")
    for side in "ab":
        entities = index.entities.select("entity", index.axis.entity, "mean", "anchor")
        entities = entities.toDF(side, f"id_{side}", f"mean_{side}", f"anchor_{side}")
        pairs = lookup_join(pairs, entities, side)
    has_min_overlap = F.expr(HAS_MIN_OVERLAP)
    fallback_weight = mean_similarity_weight(F.col("mean_a"), F.col("mean_b"))
    return pairs.select(
        *(F.col(f"id_{side}" if named else side).alias(side) for side in "ab"),
        F.expr("coalesce(n_common, if(anchor_a = anchor_b, 1, 0)) AS n_common"),
        F.when(has_min_overlap, "pearson").otherwise("mean_gap").alias("weight_kind"),
        F.when(has_min_overlap, F.col("weight"))
        .otherwise(fallback_weight)
        .alias("weight"),
    )


def get_co_ratings(
    index: RatingIndex, pairs: DataFrame, named: bool = False
) -> DataFrame:
    """Return the stars of each ``entity`` and ``neighbour`` for every pivot that both rated.

    For each pair, the side with fewer ratings is scanned and the other side is probed, so the cost
    is bounded by the less active entity. If ``named`` is set, rows also include ``entity_id``,
    ``neighbour_id`` and the pivot's id. These ids are joined to the input ratings, which have far
    fewer rows than the result.
    """
    for side in ("entity", "neighbour"):
        sizes = index.entities.selectExpr(
            f"entity AS {side}", f"n_pivots AS {side}_size"
        )
        pairs = lookup_join(pairs, sizes, side)
    oriented_pairs = materialize(
        pairs.selectExpr(
            "entity_size <= neighbour_size AS forward",
            "if(entity_size <= neighbour_size, entity, neighbour) AS walked",
            "if(entity_size <= neighbour_size, neighbour, entity) AS probed",
            "least(entity_size, neighbour_size) AS n_steps",
        )
    )

    def get_ratings(role: str) -> DataFrame:
        ratings = index.cells.selectExpr(
            f"entity AS {role}", f"stars AS {role}_stars", "pivot"
        )
        ids = index.entities.selectExpr(
            f"entity AS {role}", f"{index.axis.entity} AS {role}_id"
        )
        if named and role == "probed":
            ratings = lookup_join(
                ratings, index.pivots.select("pivot", index.axis.pivot), "pivot"
            )
        return lookup_join(ratings, ids, role) if named else ratings

    def restore_sides(suffix: str) -> tuple[str, str]:
        return (
            f"if(forward, walked{suffix}, probed{suffix}) AS entity{suffix}",
            f"if(forward, probed{suffix}, walked{suffix}) AS neighbour{suffix}",
        )

    scanned = tiled_join(
        oriented_pairs.drop("n_steps"), get_ratings("walked"), ["walked"]
    )
    row_counts = oriented_pairs.select("probed", "n_steps").union(
        index.cells.select("entity", F.lit(1))
    )
    co_ratings = grouped_lookup_join(
        scanned, get_ratings("probed"), ["probed", "pivot"], row_counts, "inner"
    )
    ids = (*restore_sides("_id"), index.axis.pivot) if named else ()
    return co_ratings.selectExpr(
        *restore_sides(""), "pivot", *restore_sides("_stars"), *ids
    )


def collect_shared_ratings(
    index: RatingIndex, pairs: DataFrame, max_entries: int | None = None
) -> DataFrame:
    """Add an ``entries`` array with each pair's co-ratings, sorted by pivot id.

    The array is split into chunks if ``max_entries`` is set, and is empty if there are no
    co-ratings.
    """
    keys = ["entity", "neighbour"]
    entry_cols = [index.axis.pivot, "entity_stars", "neighbour_stars"]
    co_ratings = get_co_ratings(index, pairs.select(keys), named=True).select(
        *keys, *entry_cols
    )
    entry_lists = collect_sorted_lists(co_ratings, keys, entry_cols, max_entries)
    joined = pairs.join(entry_lists, keys, "left").fillna(0)
    return joined.withColumn("entries", F.expr("coalesce(entries, array())"))


def most_similar(
    index: RatingIndex, k: int = 10, hot_raters: int | None = None
) -> DataFrame:
    """Return each entity's top ``k`` positively correlated neighbours.

    Ties are broken by larger overlap, then by smaller id. Raters of pivots with at least
    ``hot_raters`` raters are searched by class; by default, the strategy is chosen from the
    estimated join sizes. The result is the same either way.
    """
    index = index.for_top(k + 1)
    classes = (
        build_classes_if_cheaper(index)
        if hot_raters is None
        else group_raters(index, hot_raters)
    )
    if classes is not None:
        return class_search.find_most_similar(classes, k)
    rank_weight = rank_key(F.col("weight"))
    positive_pairs = (
        compute_correlations(index).filter("a <> b").filter(rank_weight > 0)
    )
    order_by = [rank_weight.desc(), F.desc("n_common"), "neighbour"]
    return get_top_k_per_key(
        to_directed_pairs(positive_pairs), ["entity"], order_by, k, "list_rank"
    )


def recommend_similar(
    index: RatingIndex, k: int = 10, n_similar: int = 10
) -> DataFrame:
    """Return each pivot's top ``k`` unrated entities among those most similar to its rated ones.

    With businesses as entities, the ``neighbour`` column holds each user's recommendations.
    """
    neighbour_lists = (
        most_similar(index, n_similar)
        .groupBy("entity")
        .agg(F.expr("collect_list(struct(neighbour, weight)) AS similar"))
    )
    already_rated = index.cells.selectExpr("pivot", "entity AS neighbour")
    scored = (
        lookup_join(index.cells, neighbour_lists, "entity", "inner")
        .selectExpr("pivot", "stars", "inline(similar)")
        .groupBy("pivot", "neighbour")
        .agg(
            F.expr("count(*) AS n_sources"),
            F.expr("sum(weight * stars) / sum(weight) AS prediction"),
        )
        .join(already_rated, ["pivot", "neighbour"], "left_anti")
    )
    order_by = [rank_key(F.col("prediction")).desc(), F.desc("n_sources"), "neighbour"]
    return get_top_k_per_key(scored, ["pivot"], order_by, k, "list_rank")
