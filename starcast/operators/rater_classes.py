"""Equivalence classes of entities that gave the same stars to the same *hot* pivots.

A self-join on several very popular pivots would pair up all their raters. Because stars take few
distinct values, those raters fall into few classes, and the sums over hot pivots are computed once
per pair of classes. Entity pairs that share only hot pivots use their classes' correlation. For the
few pairs that also match on a non-hot pivot, the class sums are added to the pair's own sums.

The result is exact whichever pivots are treated as hot; that choice affects only the cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import meetings
from starcast.operators.joins import SMALL_JOIN_THRESHOLD, lookup_join
from starcast.operators.meetings import HAS_MIN_OVERLAP, to_directed_pairs
from starcast.operators.rating_index import RatingIndex
from starcast.storage import materialize

# A pivot with fewer raters than this is never worth treating as hot.
MIN_HOT_RATERS = 128
# Classes add extra stages, so they must reduce the self-join row count by this factor.
MIN_COST_REDUCTION = 3
# Rater count at which a business is treated as hot by jobs that always build classes.
POPULAR_RATERS = 50
# Maps each co-rating sum column to its counterpart when the two sides of a pair are swapped.
SWAPPED_SUM_COLUMNS = {"n": "n", "x": "y", "y": "x", "xx": "yy", "yy": "xx", "xy": "xy"}


@dataclass(frozen=True)
class RaterClasses:
    """Materialized class tables. The class id, ``kin``, is the smallest entity code in the class.

    Attributes:
        members: each ``entity`` with a hot pivot, its ``eligible`` flag, its ``kin``, and its
            ``footprint``: the smallest class id with the same pivots, regardless of stars.
        cells: the cells of the hot pivots, each with its ``kin`` and ``footprint``.
        between: ``n_common`` and ``weight`` per class pair ``a <= b``. These apply to members that
            share only hot pivots.
        acquainted: the same columns for entity pairs ``a <= b`` that match on a non-hot pivot.
    """

    members: DataFrame
    cells: DataFrame
    between: DataFrame
    acquainted: DataFrame

    def correlated_classes(self) -> DataFrame:
        """Return directed class pairs (``kin``, ``other``) that meet the minimum overlap."""
        pairs = to_directed_pairs(self.between.filter(HAS_MIN_OVERLAP))
        return pairs.withColumnsRenamed({"entity": "kin", "neighbour": "other"})

    def partners(self) -> DataFrame:
        """Return the correlated ``acquainted`` pairs as directed ``entity``, ``neighbour`` rows."""
        return to_directed_pairs(self.acquainted.filter(HAS_MIN_OVERLAP))

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Return ``n_common`` and ``weight`` for the distinct ``pairs`` ``a <= b`` with co-ratings.

        The result may also include pairs that were not requested.
        """
        remaining_pairs = _with_class_ids(
            pairs.join(self.acquainted, ["a", "b"], "anti"), self.members
        )
        key_exprs = ("least(kin_a, kin_b) AS low", "greatest(kin_a, kin_b) AS high")
        keyed_pairs = remaining_pairs.dropna(subset=["kin_a", "kin_b"]).selectExpr(
            "a", "b", *key_exprs
        )
        class_overlaps = self.between.withColumnsRenamed({"a": "low", "b": "high"})
        matched = lookup_join(keyed_pairs, class_overlaps, ["low", "high"], "inner")
        return self.acquainted.union(matched.select(self.acquainted.columns))


def build_classes_if_cheaper(
    index: RatingIndex,
    wanted: DataFrame | None = None,
    baseline_rows: float = math.inf,
    candidate_counts: DataFrame | None = None,
) -> RaterClasses | None:
    """Build the classes that minimize join rows, or return None if the saving is too small.

    The cost is compared with the plain self-join and with an alternative plan that needs
    ``baseline_rows``. Each power of two is tried as the hot-pivot rater threshold; only a few
    aggregates per threshold are collected to the driver. A non-hot pivot in ``candidate_counts``
    also adds its ``n_candidates`` to the cost.
    """
    if min(index.rater_pairs, baseline_rows) <= SMALL_JOIN_THRESHOLD:
        return None
    pivot_sizes = materialize(
        meetings.flag_cells(index, wanted)
        .groupBy("pivot")
        .agg(
            F.expr("length(bin(count(*))) - 1 AS level"),
            F.expr(f"{meetings.SELF_JOIN_ROWS_EXPR} AS n"),
        )
    )
    costs = pivot_sizes.selectExpr("*", "0D AS n_candidates")
    if candidate_counts is not None:
        costs = lookup_join(pivot_sizes, candidate_counts, "pivot").fillna(0)
    level_costs = (
        costs.groupBy("level")
        .agg(F.sum("n"), F.expr("sum(n + n_candidates)"))
        .collect()
    )
    baseline_rows = min(sum(n_rows for _, n_rows, _ in level_costs), baseline_rows)
    budget = baseline_rows / MIN_COST_REDUCTION
    non_hot_costs = {
        cutoff: sum(n for level, _, n in level_costs if level < cutoff)
        for cutoff, *_ in level_costs
    }
    levels = [
        cutoff
        for cutoff in non_hot_costs
        if 2**cutoff >= MIN_HOT_RATERS and non_hot_costs[cutoff] < budget
    ]
    if baseline_rows <= SMALL_JOIN_THRESHOLD or not levels:
        return None
    hot_costs = _estimate_class_join_rows(index.cells, pivot_sizes, levels)
    n_rows, level = min(
        (non_hot_costs[cutoff] + hot_costs[cutoff], cutoff) for cutoff in levels
    )
    return group_raters(index, 2**level, wanted) if n_rows < budget else None


def group_raters(
    index: RatingIndex, min_raters: int, wanted: DataFrame | None = None
) -> RaterClasses:
    """Group entities into classes by their ratings of pivots with at least ``min_raters`` raters.

    If ``wanted``, a DataFrame with an ``entity`` column, is given, only pairs that include one of
    those entities, or a class that is the ``kin`` or ``footprint`` of one, are computed.
    """
    hot_pivots = find_hot_pivots(index, min_raters)
    hot_cells, non_hot_cells = (
        lookup_join(index.cells, hot_pivots, "pivot", how) for how in ("semi", "anti")
    )
    members = build_class_members(hot_cells)
    cells = materialize(lookup_join(hot_cells, members.drop("eligible"), "entity"))

    representative_cells = cells.filter("entity = kin").withColumn(
        "eligible", F.lit(True)
    )
    wanted_classes = None
    if wanted is not None:
        wanted_members = lookup_join(
            members, wanted.select("entity").distinct(), "entity", "semi"
        )
        wanted_classes = wanted_members.selectExpr(
            "explode(array(kin, footprint)) AS entity"
        )
    class_sums = materialize(
        meetings.compute_co_rating_sums(
            replace(index, cells=representative_cells), wanted_classes
        )
    )
    non_hot_cells = materialize(
        lookup_join(non_hot_cells, members.select("entity", "kin"), "entity")
    )
    entity_sums = meetings.compute_co_rating_sums(
        replace(index, cells=non_hot_cells), wanted, ["kin"]
    )
    entity_overlaps = meetings.finalize_overlaps(
        _add_class_sums(entity_sums, class_sums)
    )
    return RaterClasses(
        members,
        cells,
        meetings.finalize_overlaps(class_sums),
        materialize(entity_overlaps),
    )


def find_hot_pivots(index: RatingIndex, min_raters: int) -> DataFrame:
    """Materialize the codes of the pivots with at least ``min_raters`` raters."""
    rater_counts = index.cells.groupBy("pivot").agg(F.expr("count(*) AS n_raters"))
    return materialize(rater_counts.filter(f"n_raters >= {min_raters}").select("pivot"))


def build_class_members(hot_cells: DataFrame) -> DataFrame:
    """Assign the entities in ``hot_cells`` to classes and materialize the ``members`` table."""

    def build_digest_expr(columns: str) -> str:
        # Two independent 64-bit hashes make collisions negligible, so equal digests mean equal sets.
        return ", ".join(f"bit_xor(xxhash64({seed}, {columns}))" for seed in (1, 2))

    # Pair sums exclude a shared anchor, so all members of a class must have the same anchor.
    digests = materialize(
        hot_cells.groupBy("entity", "eligible", "anchor", "anchor_stars").agg(
            F.expr(
                f"struct(anchor, anchor_stars, {build_digest_expr('pivot, stars')}) AS kin_digest"
            ),
            F.expr(f"struct(anchor, {build_digest_expr('pivot')}) AS footprint_digest"),
        )
    )
    members = digests
    for name in ("kin", "footprint"):
        class_ids = digests.groupBy(f"{name}_digest").agg(F.min("entity").alias(name))
        members = lookup_join(members, class_ids, f"{name}_digest")
    return materialize(members.select("entity", "eligible", "kin", "footprint"))


def _with_class_ids(pairs: DataFrame, members: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = lookup_join(
            pairs, members.selectExpr(f"entity AS {side}", f"kin AS kin_{side}"), side
        )
    return pairs


def _add_class_sums(entity_sums: DataFrame, class_sums: DataFrame) -> DataFrame:
    """Add the sums of the corresponding class pair to each entity pair's sums."""

    def with_ordered_keys(sums: DataFrame, a: str, b: str) -> DataFrame:
        key_exprs = (
            f"if({a} <= {b}, {a}, {b}) AS low",
            f"if({a} <= {b}, {b}, {a}) AS high",
        )
        return sums.selectExpr("*", *key_exprs)

    hot_sums = with_ordered_keys(class_sums, "a", "b").selectExpr(
        "low",
        "high",
        "a = low AS ascending",
        *(f"{name} AS hot_{name}" for name in SWAPPED_SUM_COLUMNS),
    )
    same_order = "ascending = (kin_a = low)"
    totals = {
        name: F.expr(
            f"{name} + coalesce(if({same_order}, hot_{name}, hot_{swapped}), 0)"
        )
        for name, swapped in SWAPPED_SUM_COLUMNS.items()
    }
    return lookup_join(
        with_ordered_keys(entity_sums, "kin_a", "kin_b"), hot_sums, ["low", "high"]
    ).withColumns(totals)


def _estimate_class_join_rows(
    cells: DataFrame, pivot_sizes: DataFrame, levels: list[int]
) -> dict[int, float]:
    """Estimate the row count of the class self-join for each hot-pivot threshold in ``levels``."""
    hot_cells = lookup_join(
        cells, pivot_sizes.filter(f"level >= {min(levels)}"), "pivot", "inner"
    )
    digests = hot_cells.groupBy("entity").agg(
        *(
            F.expr(f"bit_xor(if(level >= {n}, xxhash64(pivot, stars), 0)) AS at{n}")
            for n in levels
        )
    )
    class_counts = (
        lookup_join(hot_cells, digests, "entity")
        .groupBy("pivot", "level", "n")
        .agg(*(F.approx_count_distinct(f"at{n}", 0.2).alias(f"at{n}") for n in levels))
    )
    total_exprs = (f"sum(if(level >= {n}, least(pow(at{n}, 2), n), 0))" for n in levels)
    return dict(zip(levels, class_counts.selectExpr(*total_exprs).first()))
