"""Self-join of entities on their shared pivots, and aggregation of the resulting co-ratings.

A correlation needs two shared pivots, so the join can skip a pivot that is the anchor (the
most-rated pivot) of both entities. If they share another pivot they match on that one, and the
anchor's stars, which are stored on every cell, are added afterwards. A business rated by a third of
all users is the anchor of them all and produces no pairs. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.weights import pearson
from starcast.operators.joins import TILE_PAIRS, lookup_join, tiled_join_with_task_count
from starcast.operators.rating_index import RatingIndex

# Minimum number of shared pivots required to compute a correlation.
MIN_OVERLAP = 2
HAS_MIN_OVERLAP = f"n_common >= {MIN_OVERLAP}"
# Co-ratings of an entity with more pivots than this are spread over all tasks to avoid skew.
BUSY_PIVOTS = 1000

# Sufficient statistics for the Pearson correlation of two entities' stars, ``x`` and ``y``.
PEARSON_SUM_EXPRS = {
    "x": "sum(x)",
    "y": "sum(y)",
    "xx": "sum(x * x)",
    "yy": "sum(y * y)",
    "xy": "sum(x * y)",
}

# Number of rows the self-join produces for one pivot, aggregated from its flagged cells.
SELF_JOIN_ROWS_EXPR = """double(count_if(wanted AND NOT anchored)) * count_if(eligible)
                + double(count_if(wanted AND anchored)) * count_if(eligible AND NOT anchored)"""


def flag_cells(index: RatingIndex, wanted: DataFrame | None) -> DataFrame:
    """Flag each cell as ``anchored`` (on its entity's anchor) and ``wanted`` (entity requested)."""
    cells = index.cells.selectExpr("*", "pivot = anchor AS anchored")
    if wanted is None:
        return cells.selectExpr("*", "true AS wanted")
    wanted_flags = (
        wanted.select("entity").distinct().selectExpr("entity", "true AS wanted")
    )
    return lookup_join(cells, wanted_flags, "entity")


def compute_co_rating_sums(
    index: RatingIndex, wanted: DataFrame | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the co-rating count ``n`` and Pearson sums per unordered entity pair ``a``, ``b``.

    A shared anchor is excluded from both; its stars are returned as ``anchor_x`` and ``anchor_y``.
    The entity-level cell columns in ``carried`` are passed through with suffixes ``_a`` and ``_b``.
    """
    return (
        _meetings(index, wanted, carried)
        .groupBy("a", "b", "slice", *_add_pair_suffixes(carried))
        .agg(
            F.expr("count(*) AS n"),
            *(
                F.expr(sum_expr).alias(name)
                for name, sum_expr in PEARSON_SUM_EXPRS.items()
            ),
            *(F.max(name).alias(name) for name in ("anchor_x", "anchor_y")),
        )
        .drop("slice")
    )


def finalize_overlaps(sums: DataFrame) -> DataFrame:
    """Add any shared anchor to the sums and return ``n_common`` and ``weight`` per ``a <= b``."""
    return with_pearson(
        sums.selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "n + if(anchor_x IS NULL, 0, 1) AS n_common",
            "x + coalesce(anchor_x, 0) AS x",
            "y + coalesce(anchor_y, 0) AS y",
            "xx + coalesce(anchor_x * anchor_x, 0) AS xx",
            "yy + coalesce(anchor_y * anchor_y, 0) AS yy",
            "xy + coalesce(anchor_x * anchor_y, 0) AS xy",
        )
    )


def with_pearson(sums: DataFrame) -> DataFrame:
    """Replace each pair's sums with its Pearson correlation, ``weight``."""
    weight = pearson(*map(F.col, ("n_common", *PEARSON_SUM_EXPRS)))
    return sums.select("a", "b", "n_common", weight.alias("weight"))


def to_directed_pairs(pairs: DataFrame) -> DataFrame:
    """Expand pairs ``a <= b`` into one ``entity``, ``neighbour`` row per direction."""
    forward, backward = (
        f"struct({src} AS entity, {dst} AS neighbour)" for src, dst in ("ab", "ba")
    )
    directions = f"inline(if(a = b, array({forward}), array({forward}, {backward})))"
    return pairs.selectExpr(
        directions, *(name for name in pairs.columns if name not in ("a", "b"))
    )


def _add_pair_suffixes(names: Sequence[str]) -> list[str]:
    return [f"{name}_{side}" for name in names for side in "ab"]


def _meetings(
    index: RatingIndex, wanted: DataFrame | None, carried: Sequence[str]
) -> DataFrame:
    """Return one row per entity pair and shared pivot, excluding a shared anchor.

    The output is partitioned by ``a`` and ``slice``, a salt derived from ``b``. Consecutive join
    output rows then mostly land in the same partition, and compress far better than scattered pairs.
    """
    cells = flag_cells(index, wanted)
    left = cells.filter("wanted").selectExpr(
        "pivot",
        "entity AS a",
        "stars AS x",
        "anchor AS anchor_a",
        "anchor_stars AS anchor_x",
        *(f"{name} AS {name}_a" for name in carried),
        "eligible",
        f"n_pivots > {BUSY_PIVOTS} AS busy",
        "explode(if(anchored, array(false), array(false, true))) AS partner_anchored",
    )
    right = cells.filter("eligible").selectExpr(
        "pivot",
        "entity AS b",
        "stars AS y",
        "anchor AS anchor_b",
        "anchor_stars AS anchor_y",
        *(f"{name} AS {name}_b" for name in carried),
        "anchored AS partner_anchored",
        "wanted AS partner_seeks",
    )
    join_keys = ["pivot", "partner_anchored"]
    n_salts = 1 + index.n_entities // TILE_PAIRS
    joined, n_tasks = tiled_join_with_task_count(
        left, right, join_keys, at_most=index.rater_pairs
    )
    anchor_exprs = (
        f"if(anchor_a = anchor_b, anchor_{side}, NULL) AS anchor_{side}"
        for side in "xy"
    )
    columns = ("a", "x", "y", "b", *_add_pair_suffixes(carried), *anchor_exprs)
    # Deduplicate pairs that match in both directions.
    return (
        joined.filter("a <= b OR partner_seeks IS NULL OR NOT eligible")
        .selectExpr(f"if(busy, b, pmod(b, {n_salts})) AS slice", *columns)
        .repartition(n_tasks, "a", "slice")
    )
