"""Neighbour candidate generation for pivots with many raters, where a full scan would be quadratic.

A rater's weight is either a correlation, which few raters have with any given entity, or it
decreases with the difference between their means. The top neighbours are therefore among the
entity's correlated partners and the raters with the nearest means. The latter are found with a
range join: the pivot's raters are sorted by mean, and each request reads a small window on either
side of its own position (``rung``).

Every range of raters omitted from a shortlist is represented by a *sentinel*, a candidate with null
stars that ranks at least as high as any of them would. If a request's top candidates contain no
sentinel, they are provably the same as those of a full scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.weights import mean_similarity_weight
from starcast.operators.joins import lookup_join, tiled_join
from starcast.operators.keyed import with_running_total, stack, get_top_k_per_key
from starcast.storage import materialize


def build_shortlist(
    requests: DataFrame, cells: DataFrame, correlations: DataFrame, depth: int
) -> DataFrame:
    """Return weighted candidates and sentinels for ``requests`` (``entity``, ``pivot``, ``mean``).

    Args:
        cells: the ratings of the requested pivots.
        correlations: all correlations of the requesting entities: ``entity``, ``neighbour`` and
            ``weight``.
        depth: the number of raters to keep per distinct mean, and the minimum number to keep on
            either side of a request.
    """
    raters = cells.selectExpr("pivot", "entity AS neighbour", "stars")
    correlated = lookup_join(
        tiled_join(requests.select("entity", "pivot"), correlations, ["entity"]),
        raters,
        ["neighbour", "pivot"],
        "inner",
    )
    # Force a sort-merge join: code pairs compress so well that Spark would broadcast millions of them.
    correlated_flags = correlations.selectExpr(
        "entity", "neighbour", "true AS correlated"
    ).hint("merge")
    uncorrelated = (
        lookup_join(
            nearest_by_mean(requests, cells, depth),
            correlated_flags,
            ["entity", "neighbour"],
        )
        .filter("correlated IS NULL OR stars IS NULL")
        .select(correlated.columns)
    )
    return correlated.unionByName(uncorrelated)


def nearest_by_mean(requests: DataFrame, cells: DataFrame, depth: int) -> DataFrame:
    """Return the raters whose mean is nearest to each request's, plus sentinels for the rest."""
    # Raters with equal means tie and are taken in id order, so only the first ``depth`` are kept, plus
    # one sentinel for the rest. A radius of twice that size spans at least one complete tie group.
    max_ties = depth + 1
    radius = 2 * max_ties
    raters = cells.select("pivot", "mean", "entity", "stars")
    top_raters = get_top_k_per_key(
        raters, ["pivot", "mean"], ["entity"], max_ties, "place"
    )
    probes = requests.selectExpr("pivot", "mean", "entity", "0 AS place")
    sort_cols = ["pivot", "mean", "place", "entity"]
    ranked = materialize(
        with_running_total(
            stack([top_raters, probes]), sort_cols, F.expr("int(place > 0)"), "rung"
        )
    )
    # Spark estimates an exploded table at the size of its source, and would broadcast a row for every
    # offset of every request. Explode only the two or three buckets (``flight``) within the radius.
    buckets_expr = (
        f"sequence((rung + {1 - radius}) div {radius}, rung div {radius} + 1)"
    )
    bucketed_requests = ranked.filter("place = 0").selectExpr(
        "entity",
        "pivot",
        "mean",
        "rung AS own_rung",
        f"explode({buckets_expr}) AS flight",
    )
    bucketed_raters = (
        ranked.filter("place > 0")
        .withColumnsRenamed({"entity": "neighbour", "mean": "neighbour_mean"})
        .selectExpr("*", f"rung div {radius} AS flight")
    )
    candidates = (
        lookup_join(bucketed_requests, bucketed_raters, ["flight", "pivot"], "inner")
        .filter(f"rung - own_rung BETWEEN {1 - radius} AND {radius}")
        .selectExpr("*", f"rung - own_rung IN ({1 - radius}, {radius}) AS outermost")
    )
    # Boundary rows are sentinels for all raters outside the window, whatever their ids, so they must win ties.
    return candidates.select(
        "entity",
        "pivot",
        F.expr("if(outermost, -1, neighbour) AS neighbour"),
        "mean",
        "neighbour_mean",
        mean_similarity_weight(F.col("mean"), F.col("neighbour_mean")).alias("weight"),
        F.expr(f"if(outermost OR place = {max_ties}, NULL, stars) AS stars"),
    )
