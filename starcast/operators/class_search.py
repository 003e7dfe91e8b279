"""Exact top-k neighbour search that prunes with an upper bound instead of scoring every pair.

An entity's *partners* are the neighbours with which it has a pair-specific correlation. All members
of a rater class rank non-partners identically, so they share one truncated candidate list. Each
entity removes its partners from that list and adds them with their own weights.

The list's last entry is a *bound*: no omitted non-partner outranks it by weight, overlap and ID. A
search is complete when its top k contains no bound. Only incomplete searches are retried, with
longer lists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.weights import mean_similarity_weight, rank_key
from starcast.operators.joins import lookup_join, tiled_join
from starcast.operators.keyed import stack, get_top_k_per_key
from starcast.operators.rater_classes import RaterClasses
from starcast.operators.shortlist import nearest_by_mean
from starcast.session import run_concurrently
from starcast.storage import materialize, materialize_with_metrics

# Initial list length as a multiple of k, and the factor by which it grows on each retry.
FIRST_DEPTH, DEEPENING = 2, 8


def find_most_similar(classes: RaterClasses, k: int) -> DataFrame:
    """Return each entity's top ``k`` positive correlations.

    Ties are broken by larger overlap, then smaller ID.
    """
    weight_key = rank_key(F.col("weight"))
    sort_keys = [weight_key.desc(), F.desc("n_common")]
    partners = classes.partners()
    class_correlations = classes.correlated_classes().filter(weight_key > 0)
    positive_partners = partners.filter(
        (weight_key > 0) & F.expr("entity <> neighbour")
    )

    def build_candidates(asking: DataFrame, depth: int) -> DataFrame:
        class_pairs = lookup_join(
            class_correlations, asking.select("kin").distinct(), "kin", "semi"
        )
        top_members = _get_top_members(
            class_pairs, ["kin"], sort_keys, classes.members, depth
        )
        class_candidates = lookup_join(asking, top_members, "kin", "inner").filter(
            "entity <> neighbour OR is_bound"
        )
        partner_candidates = lookup_join(
            positive_partners, asking.select("entity"), "entity", "semi"
        )
        return stack(
            [
                _exclude_correlated_pairs(class_candidates, partners).drop("kin"),
                partner_candidates,
            ]
        )

    queries = classes.members.select("entity", "kin")
    member_neighbours = _deepened(
        queries, ["entity"], build_candidates, sort_keys, k, "list_rank"
    )
    non_member_pairs = lookup_join(
        positive_partners, queries.select("entity"), "entity", "anti"
    )
    order_by = [*sort_keys, "neighbour"]
    return member_neighbours.unionByName(
        get_top_k_per_key(non_member_pairs, ["entity"], order_by, k, "list_rank")
    )


def find_top_raters(requests: DataFrame, classes: RaterClasses, k: int) -> DataFrame:
    """Return the top ``k`` raters for each request (``entity``, ``mean``) on a hot ``pivot``.

    Non-partners whose ``footprint`` overlaps too little with the entity's are weighted by mean
    similarity. If a footprint has more such raters than fit in a candidate list, they are searched
    as a separate group (identified by ``ladder``) with ``nearest_by_mean``.
    """
    request_keys = ["entity", "pivot"]
    sort_keys = [rank_key(F.col("weight")).desc()]
    partners = classes.partners()
    class_correlations = classes.correlated_classes().drop("n_common")
    raters = classes.cells.filter("eligible")
    class_ratings = classes.cells.filter("entity = kin").selectExpr(
        "kin AS other", "pivot", "stars"
    )
    rater_groups = materialize(
        raters.groupBy("pivot", "footprint")
        .agg(F.expr("count(*) AS n_raters"))
        .withColumn("ladder", F.monotonically_increasing_id())
    )

    def get_partner_candidates(asking: DataFrame) -> DataFrame:
        partner_pairs = tiled_join(
            asking.select(*request_keys), partners.drop("n_common"), ["entity"]
        )
        neighbour_ratings = raters.selectExpr("entity AS neighbour", "pivot", "stars")
        return lookup_join(
            partner_pairs, neighbour_ratings, ["neighbour", "pivot"], "inner"
        )

    def get_class_candidates(asking: DataFrame, depth: int) -> DataFrame:
        class_pairs = tiled_join(
            asking.select("kin", "pivot").distinct(), class_correlations, ["kin"]
        )
        rated_pairs = lookup_join(
            class_pairs, class_ratings, ["other", "pivot"], "inner"
        )
        top_members = _get_top_members(
            rated_pairs, ["kin", "pivot"], sort_keys, classes.members, depth
        )
        return lookup_join(
            asking.select(*request_keys, "kin"), top_members, ["kin", "pivot"], "inner"
        ).drop("kin")

    def scan_small_groups(footprint_queries: DataFrame, depth: int) -> DataFrame:
        small_group_raters = lookup_join(
            raters,
            rater_groups.filter(f"n_raters > {depth}"),
            ["pivot", "footprint"],
            "anti",
        )
        neighbours = small_group_raters.selectExpr(
            "pivot",
            "footprint AS other",
            "entity AS neighbour",
            "mean AS neighbour_mean",
            "stars",
        )
        uncorrelated_pairs = lookup_join(
            tiled_join(footprint_queries, neighbours, ["pivot"]),
            class_correlations,
            ["kin", "other"],
            "anti",
        )
        weight = mean_similarity_weight(F.col("mean"), F.col("neighbour_mean"))
        return uncorrelated_pairs.select(
            *request_keys, "neighbour", weight.alias("weight"), "stars"
        )

    def search_large_groups(footprint_queries: DataFrame, depth: int) -> DataFrame:
        large_groups = rater_groups.filter(f"n_raters > {depth}").selectExpr(
            "pivot", "footprint AS other", "ladder"
        )
        group_pairs = tiled_join(
            footprint_queries.select("kin", "pivot").distinct(), large_groups, ["pivot"]
        )
        uncorrelated_groups = materialize(
            lookup_join(group_pairs, class_correlations, ["kin", "other"], "anti").drop(
                "other"
            )
        )
        probes = tiled_join(footprint_queries, uncorrelated_groups, ["kin", "pivot"])
        probed_groups = lookup_join(
            rater_groups,
            uncorrelated_groups.select("ladder").distinct(),
            "ladder",
            "semi",
        )
        group_raters = lookup_join(
            raters, probed_groups, ["pivot", "footprint"], "inner"
        )
        probes, group_raters = (
            df.withColumn("pivot", F.col("ladder")) for df in (probes, group_raters)
        )
        nearest = nearest_by_mean(probes, group_raters, depth).withColumnRenamed(
            "pivot", "ladder"
        )
        return lookup_join(nearest, rater_groups, "ladder").selectExpr(
            *request_keys, "neighbour", "weight", "stars", "stars IS NULL AS is_bound"
        )

    def build_candidates(asking: DataFrame, depth: int) -> DataFrame:
        footprint_queries = asking.selectExpr(
            "coalesce(footprint, -1) AS kin", "pivot", "entity", "mean"
        )
        *other_candidates, partner_candidates = run_concurrently(
            asking.sparkSession,
            lambda: get_class_candidates(asking, depth),
            lambda: scan_small_groups(footprint_queries, depth),
            lambda: search_large_groups(footprint_queries, depth),
            lambda: get_partner_candidates(asking),
        )
        return stack(
            [
                _exclude_correlated_pairs(stack(other_candidates), partners),
                partner_candidates,
            ]
        )

    queries = materialize(
        lookup_join(requests.select(*request_keys, "mean"), classes.members, "entity")
    )
    return _deepened(
        queries, request_keys, build_candidates, sort_keys, k, "neighbour_rank"
    )


def _deepened(
    asking: DataFrame,
    keys: Sequence[str],
    candidates: Callable[[DataFrame, int], DataFrame],
    merits: Sequence[Column],
    k: int,
    rank: str,
) -> DataFrame:
    """Find the top ``k`` candidates per key by iterative deepening, until they contain no bound."""
    results, depth = [], FIRST_DEPTH * k
    has_bound = F.bool_or(F.expr("is_bound <=> true")).over(Window.partitionBy(*keys))
    while True:
        top_k = get_top_k_per_key(
            candidates(asking, depth), keys, [*merits, "neighbour"], k, rank
        )
        top_k, metrics = materialize_with_metrics(
            top_k.withColumn("unfinished", has_bound),
            n_unfinished="count_if(unfinished)",
        )
        results.append(top_k.filter("NOT unfinished").drop("unfinished", "is_bound"))
        if not metrics["n_unfinished"]:
            return stack(results)
        retry_keys = top_k.filter(f"unfinished AND {rank} = 1").select(*keys)
        asking = materialize(lookup_join(asking, retry_keys, keys, "semi"))
        depth = DEEPENING * depth


def _get_top_members(
    pairs: DataFrame,
    keys: Sequence[str],
    merits: Sequence[Column],
    members: DataFrame,
    depth: int,
) -> DataFrame:
    """Return the top ``depth`` members of each key's ``other`` classes.

    The member at rank ``depth`` is flagged ``is_bound``. A class's ID is that of its first member,
    so every higher-ranked class takes at least one position ahead of it.
    """
    top_classes = get_top_k_per_key(
        pairs, keys, [*merits, "other"], depth, "class_place"
    )
    eligible_members = members.filter("eligible").selectExpr(
        "kin AS other", "entity AS neighbour"
    )
    ranked_members = get_top_k_per_key(
        eligible_members, ["other"], ["neighbour"], depth, "member_place"
    )
    top_classes = lookup_join(
        top_classes,
        eligible_members.groupBy("other").agg(F.expr("count(*) AS size")),
        "other",
    )
    member_limit = f"int(least(size, {depth + 1} - class_place))"
    member_ranks = F.expr(f"explode(sequence(1, {member_limit})) AS member_place")
    expanded = lookup_join(
        top_classes.select("*", member_ranks),
        ranked_members,
        ["other", "member_place"],
        "inner",
    )
    top_members = get_top_k_per_key(
        expanded, keys, [*merits, "neighbour"], depth, "place"
    )
    flagged = top_members.withColumn("is_bound", F.col("place") == depth)
    return materialize(
        flagged.drop("other", "size", "class_place", "member_place", "place")
    )


def _exclude_correlated_pairs(candidates: DataFrame, partners: DataFrame) -> DataFrame:
    """Drop candidates with a pair-specific correlation. Bounds remain valid, so they are kept."""
    # Force a sort-merge join: encoded ID pairs compress so well that Spark would otherwise treat
    # millions of them as small enough to broadcast.
    partner_flags = partners.selectExpr(
        "entity", "neighbour", "true AS is_partner"
    ).hint("merge")
    flagged = lookup_join(candidates, partner_flags, ["entity", "neighbour"])
    return flagged.filter("is_partner IS NULL OR is_bound").drop("is_partner")
