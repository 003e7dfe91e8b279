"""Input profiling: orphan ids, distinct reviewer counts, heavy hitters and near-duplicates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join, tiled_join
from starcast.operators.keyed import stack
from starcast.operators.meetings import HAS_MIN_OVERLAP, MIN_OVERLAP
from starcast.operators.rating_index import RatingIndex
from starcast.operators.similarity import compute_pair_overlaps
from starcast.storage import materialize


def build_orphan_report(
    profiles: DataFrame, key: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's rows and distinct ids, and how many of each have no matching profile.

    All tables are counted per id in a single aggregation, which avoids one join per table.
    """
    tagged_dfs = [df.selectExpr(key, f"1 AS in_{name}") for name, df in tables.items()]
    counts_per_id = (
        stack([*tagged_dfs, profiles.selectExpr(key, "1 AS profiled")])
        .groupBy(key)
        .agg(
            F.expr("count(profiled) = 0 AS orphan"),
            *(F.expr(f"count(in_{name}) AS in_{name}") for name in tables),
        )
    )
    report_structs = ", ".join(
        f"""struct('{name}' AS table_name, '{key}' AS id_column,
                   coalesce(sum(in_{name}), 0) AS n_rows, count_if(in_{name} > 0) AS n_ids,
                   coalesce(sum(in_{name}) FILTER (WHERE orphan), 0) AS n_orphan_rows,
                   count_if(in_{name} > 0 AND orphan) AS n_orphan_ids)"""
        for name in tables
    )
    return counts_per_id.selectExpr(f"array({report_structs}) AS report").selectExpr(
        "inline(report)"
    )


def estimate_distinct_reviewers(
    reviews: DataFrame, log2_entries: int = 14
) -> DataFrame:
    """Return each business's review count and approximate number of distinct reviewers.

    A theta sketch keeps the ``2 ** log2_entries`` smallest hashes. It is small and exact for a
    typical business, bounded in size for a hot one, and unaffected by row order or duplicates.
    """
    user_hash = F.expr("if(user_id IS NULL, NULL, xxhash64(user_id))")
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(user_hash, log2_entries))
    return reviews.groupBy("business_id").agg(
        F.expr("count(*) AS n_reviews"), estimate.alias("n_reviewers")
    )


def find_heavy_hitters(reviews: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return the businesses that account for at least ``1 / one_in`` of all reviews.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    n_total = reviews.count()
    counts = reviews.groupBy("business_id").agg(F.expr("count(*) AS n_reviews"))
    heavy_hitters = counts.filter(f"n_reviews * {one_in} >= {n_total}")
    return heavy_hitters.selectExpr("*", f"{n_total}L AS n_total")


def find_overlapping_entities(
    index: RatingIndex, min_jaccard: float = 0.5
) -> DataFrame:
    """Return pairs ``a < b`` with multiple shared pivots and Jaccard similarity >= ``min_jaccard``.

    Uses size and prefix filtering: two such entities have similar sizes and share one of their
    least popular pivots, so only those pivots are joined.
    """
    prefixes = materialize(_get_prefix_pivots(index, min_jaccard))
    neighbour_prefixes = prefixes.selectExpr(
        "pivot", "entity AS neighbour", "n_pivots AS n_others"
    )
    size_filter = (
        f"least(n_pivots, n_others) / greatest(n_pivots, n_others) >= {min_jaccard}D"
    )
    candidates = tiled_join(
        prefixes, neighbour_prefixes, ["pivot"], at_most=index.rater_pairs
    )
    pairs = compute_pair_overlaps(
        index, candidates.filter(f"entity < neighbour AND {size_filter}")
    ).filter(HAS_MIN_OVERLAP)
    for side in "ab":
        sizes = index.entities.selectExpr(
            f"entity AS {side}", f"n_pivots AS size_{side}"
        )
        pairs = lookup_join(pairs, sizes, side)
    jaccard = "n_common / (size_a + size_b - n_common) AS jaccard"
    return pairs.selectExpr("a", "b", "n_common", jaccard).filter(
        f"jaccard >= {min_jaccard}D"
    )


def _get_prefix_pivots(index: RatingIndex, min_jaccard: float) -> DataFrame:
    """Return each entity's pivots, minus a most-popular suffix too short to qualify a pair alone.

    The cutoff comes from counts per popularity value, so no task sorts all pivots of a hot entity.
    """
    cells = lookup_join(
        index.cells, index.pivots.select("pivot", "popularity"), "pivot"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("entity").orderBy(F.desc("popularity"))
    )
    cutoffs = (
        cells.groupBy("entity", "n_pivots", "popularity")
        .count()
        .withColumn("n", cumulative_count)
        .filter(f"n >= {MIN_OVERLAP} AND n / n_pivots >= {min_jaccard}D")
        .groupBy("entity")
        .agg(F.expr("max(popularity) AS cut"))
    )
    prefixes = lookup_join(cells, cutoffs, "entity", "inner").filter(
        "popularity <= cut"
    )
    return prefixes.select("pivot", "entity", "n_pivots")
