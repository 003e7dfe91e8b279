"""Initial partitioning of a corpus into the Voronoi cells of pivots, with boundary replication.

Unrelated texts all have a Jaccard distance of about 1, so a few pivots cannot separate them: about
one is needed per cluster of similar texts. Comparing every set with that many pivots is infeasible,
so an inverted index of rare shingles is used to find candidate pivots for each set.

A set's home cell is that of its nearest candidate pivot. It is replicated to another cell if the
triangle inequality cannot rule out a match there: its distance to that pivot must be within the
join radius of the pivot distances of the members it could match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.metric_join import MEMBER_COLUMNS
from starcast.llm.texts import map_texts
from starcast.operators.joins import lookup_join
from starcast.storage import materialize

# Prevents floating-point rounding from excluding a set that lies exactly on a window boundary.
DISTANCE_TOLERANCE = 1e-9


def assign_pivot_cells(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each ``node`` to its home ``pivot`` cell (``at_home``) and to any replica cells.

    Each row has the ``distance`` to the pivot and whether the two are a match (``linked``). Any two
    sets at least ``threshold_pct`` percent similar share a cell that is the home of one of them.
    """
    postings, candidate_pivots = _find_nearby_pivots(sets, threshold_pct)
    home_cells = materialize(
        _add_pivot_distances(candidate_pivots, sets, threshold_pct)
        .groupBy("node")
        .agg(F.expr("min(struct(distance, pivot, linked)) AS nearest"))
        .select("node", "nearest.*")
    )
    home_postings = materialize(lookup_join(postings, home_cells, "node", "inner"))
    # Matching sets share a rare shingle. Only the one with the greater pivot id is replicated.
    cell_bounds = home_postings.groupBy("shingle", "pivot").agg(
        F.expr("min(distance) AS inner"), F.expr("max(distance) AS outer")
    )
    candidate_replicas = (
        lookup_join(
            home_postings.selectExpr("shingle", "node", "pivot AS home"),
            cell_bounds,
            "shingle",
            "inner",
        )
        .filter("pivot < home")
        .groupBy("node", "pivot")
        .agg(F.min("inner").alias("inner"), F.max("outer").alias("outer"))
    )
    radius = 1 - threshold_pct / 100 + DISTANCE_TOLERANCE
    in_window = F.col("distance").between(
        F.col("inner") - radius, F.col("outer") + radius
    )
    replicas = (
        _add_pivot_distances(candidate_replicas, sets, threshold_pct)
        .filter(in_window)
        .select(home_cells.columns)
    )
    return home_cells.selectExpr("*", "true AS at_home").union(
        replicas.selectExpr("*", "false")
    )


def _find_nearby_pivots(
    sets: DataFrame, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rare shingles on which each ``node`` may have a match, and its candidate pivots.

    Each shingle selects its highest-ranked set as pivot, which favours a cluster's original text. A
    second round of propagation through the sets leaves one pivot per cluster instead of hundreds.
    """
    top_pivot_aggs = (
        F.expr("max_by(pivot, rank) AS pivot"),
        F.expr("max(rank) AS rank"),
    )

    def propagate_top_pivot(candidates: DataFrame) -> DataFrame:
        stats_aggs = (F.expr("count(*) AS n"), F.expr("min(size) AS smallest"))
        top_pivots = (
            candidates.groupBy("shingle")
            .agg(*top_pivot_aggs, *stats_aggs)
            .filter("n > 1")
            .drop("n")
        )
        joined = lookup_join(
            candidates.drop("pivot", "rank"), top_pivots, "shingle", "inner"
        )
        return joined.filter("smallest <= largest_partner").drop("smallest")

    # Size filter: the more elements are unique to a set, the smaller its matches must be.
    n_shared = "octet_length(elements) div 8"
    candidates = sets.selectExpr(
        "node",
        "size",
        f"{100 + threshold_pct} * ({n_shared}) div {threshold_pct} - size AS largest_partner",
        "node AS pivot",
        "(bigint(size(rarest)) << 40) + (xxhash64(node) >>> 24) AS rank",
        "rarest AS shingle",
    ).withColumn("shingle", F.explode("shingle"))
    first_round = materialize(propagate_top_pivot(candidates))
    postings = first_round.drop("pivot", "rank")
    second_round = propagate_top_pivot(
        lookup_join(postings, first_round.groupBy("node").agg(*top_pivot_aggs), "node")
    )
    return (
        postings,
        second_round.selectExpr(
            "explode(array(node, pivot)) AS node", "pivot"
        ).distinct(),
    )


def _add_pivot_distances(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Add each ``node``'s Jaccard ``distance`` to its ``pivot``, and a ``linked`` match flag."""

    def count_shared_elements(
        node_sets: list[bytes], pivot_sets: list[bytes]
    ) -> Iterator[tuple]:
        for pair in zip(node_sets, pivot_sets):
            left, right = (np.frombuffer(packed, np.uint64) for packed in pair)
            yield (
                np.count_nonzero(
                    right.take(right.searchsorted(left), mode="clip") == left
                ),
            )

    pivots = sets.selectExpr(
        "node AS pivot", "size AS pivot_size", "elements AS pivot_elements"
    )
    joined = lookup_join(
        lookup_join(pairs, sets.select(*MEMBER_COLUMNS), "node"), pivots, "pivot"
    )
    input_cols = [F.col("elements"), F.col("pivot_elements")]
    keep_cols = [*pairs.columns, F.expr("size + pivot_size AS sizes")]
    return map_texts(
        joined, input_cols, count_shared_elements, "shared bigint", keep_cols
    ).selectExpr(
        *pairs.columns,
        "1 - shared / (sizes - shared) AS distance",
        f"100 * shared >= {threshold_pct} * (sizes - shared) AS linked",
    )
