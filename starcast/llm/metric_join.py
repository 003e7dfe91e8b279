"""Exact Jaccard similarity self-join of sets, within regions of any size.

A region that fits in one task is joined locally. A larger region is partitioned into the Voronoi
cells of a few pivots, sets near a boundary are replicated to the neighbouring cells, and each cell
is then processed as a region.

Pivots cannot split a dense cluster of near-duplicates, so such a region is split into tiles that
are joined pairwise. When only connectivity is needed, sets known to be connected to the same pivot
are not compared, so a cluster of connected duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm import voronoi
from starcast.llm.texts import map_groups
from starcast.operators.joins import lookup_join
from starcast.storage import materialize, materialize_with_metrics

# Limits on what a task joins at once: bytes bound memory use, and set count bounds comparisons.
REGION_BYTES, REGION_SETS = 1 << 23, 512

MEMBER_COLUMNS = ("node", "size", "elements")
# Estimated memory footprint of one set in a task.
MEMBER_BYTES_SQL = "octet_length(elements) + 512"
# Sentinel anchor for a set that is not known to be connected to a pivot.
NO_ANCHOR = -1


def metric_join(
    members: DataFrame, percent: int, every_link: bool, region_bytes: int = REGION_BYTES
) -> DataFrame:
    """Return edges ``a``, ``b`` between sets in a ``region`` that are at least ``percent`` similar.

    Each member has a non-negative ``node`` id, a ``size`` and packed, sorted ``elements``.
    If an ``at_home`` column is present, pairs where it is false for both members may be skipped.
    With ``every_link``, every edge is returned at least once, with its ``similarity``. Otherwise
    the returned pairs are only guaranteed to give the same connected components.
    """
    at_home = F.col("at_home") if "at_home" in members.columns else F.lit(True)
    members = members.select("region", *MEMBER_COLUMNS, at_home.alias("at_home"))
    edge_dfs = []
    while True:
        members = materialize(members)
        large_regions, metrics = materialize_with_metrics(
            members.groupBy("region").agg(_n_tiles(region_bytes)).filter("n_tiles > 1"),
            n="count(*)",
        )
        if not metrics["n"]:
            return reduce(
                DataFrame.union, edge_dfs, _joined(members, percent, every_link)
            )
        large_region_members = lookup_join(members, large_regions, "region", "inner")
        assignments = materialize(
            _assign_pivots(large_region_members, percent, every_link)
        )
        splittable_regions = materialize(_find_splittable_regions(assignments))
        tile_pairs = _build_tile_pairs(
            lookup_join(assignments, splittable_regions, "region", "anti"), region_bytes
        )
        small_region_members = lookup_join(members, large_regions, "region", "anti")
        edge_dfs.append(
            _joined(small_region_members.unionByName(tile_pairs), percent, every_link)
        )
        edge_dfs.append(
            assignments.filter(f"anchor <> {NO_ANCHOR}").selectExpr(
                "anchor", "node", "double(NULL)"
            )
        )
        members = _explode_cells(
            lookup_join(assignments, splittable_regions, "region", "semi")
        ).selectExpr("xxhash64(region, cell) AS region", *MEMBER_COLUMNS, "at_home")


def _n_tiles(region_bytes: int) -> Column:
    required_tiles_sql = f"ceil(greatest(sum({MEMBER_BYTES_SQL}) / {region_bytes}, count(*) / {REGION_SETS}))"
    return F.expr(f"int(least({required_tiles_sql}, count(*))) AS n_tiles")


def _joined(members: DataFrame, percent: int, every_link: bool) -> DataFrame:
    def join_region(rows: list[tuple]) -> Iterator[tuple]:
        _, nodes, sizes, elements, at_home = zip(*sorted(rows))
        region = voronoi.Region(sizes, elements, percent, every_link)
        region.join(np.array(at_home))
        edges = region.links or dict.fromkeys(
            zip(region.roots.tolist(), range(len(nodes)))
        )
        return (
            (nodes[a], nodes[b], similarity)
            for (a, b), similarity in edges.items()
            if a != b
        )

    schema = "a bigint, b bigint, similarity double"
    return map_groups(
        members.select("region", *MEMBER_COLUMNS, "at_home"), join_region, schema
    )


def _assign_pivots(members: DataFrame, percent: int, every_link: bool) -> DataFrame:
    """Add each member's ``nearest`` pivot, cells (``windows``) and lowest connected pivot (``anchor``)."""
    pivots = (
        members.withColumn("draw", F.xxhash64("region", "node"))
        .groupBy("region", "n_tiles", F.pmod("draw", F.lit(voronoi.N_PIVOTS)))
        .agg(
            F.min_by(
                F.struct(*MEMBER_COLUMNS), F.struct(~F.col("at_home"), "draw")
            ).alias("pivot")
        )
        .selectExpr("explode(sequence(0, n_tiles - 1)) AS tile", "region", "pivot.*")
    )
    tiled = members.selectExpr(
        "pmod(hash(node), n_tiles) AS tile", "region", *MEMBER_COLUMNS, "at_home"
    )
    task_rows = tiled.unionByName(pivots, allowMissingColumns=True).selectExpr(
        "concat_ws('/', region, tile) AS task",
        "isnotnull(at_home)",
        "region",
        *MEMBER_COLUMNS,
        "at_home",
    )

    def assign_cells(rows: list[tuple]) -> Iterator[tuple]:
        rows.sort()
        _, is_member, _, nodes, sizes, elements, _ = zip(*rows)
        n_pivots = is_member.count(False)
        region = voronoi.Region(sizes, elements, percent, every_link)
        distances = region.distances(np.arange(len(rows)), np.arange(n_pivots))
        nearest, cell_mask = voronoi.assign_voronoi_cells(distances, percent)
        if not every_link:
            region.join(np.array(is_member))
        for i in range(n_pivots, len(rows)):
            root = region.roots[i]
            anchor = nodes[root] if root < n_pivots else NO_ANCHOR
            yield *rows[i][2:], int(nearest[i]), np.flatnonzero(
                cell_mask[i]
            ).tolist(), anchor

    schema = (
        "region bigint, node bigint, size bigint, elements binary, at_home boolean, "
        "nearest int, windows array<int>, anchor bigint"
    )
    return map_groups(task_rows, assign_cells, schema)


def _explode_cells(assignments: DataFrame) -> DataFrame:
    """Return one row per member and ``cell``, for its home cell and any it is replicated to."""
    cells = assignments.withColumn("cell", F.explode("windows"))
    return cells.withColumn("at_home", F.expr("at_home AND cell = nearest"))


def _find_splittable_regions(assignments: DataFrame) -> DataFrame:
    """Return the regions where splitting into cells substantially reduces the comparison count."""
    cell_counts = (
        _explode_cells(assignments)
        .groupBy("region", "cell")
        .agg(
            F.expr("double(count_if(at_home)) AS n_hosts"),
            F.expr("count_if(cell = nearest) AS n_nearest"),
            F.expr("count(*) AS n"),
        )
    )
    cost_ratio_sql = (
        "try_divide(sum(n_hosts * n), sum(n_hosts) * sum(n_nearest)) AS share"
    )
    cost_ratios = cell_counts.groupBy("region").agg(F.expr(cost_ratio_sql))
    return cost_ratios.filter(f"share <= {voronoi.MAX_SPLIT_COST_RATIO}").select(
        "region"
    )


def _build_tile_pairs(assignments: DataFrame, region_bytes: int) -> DataFrame:
    """Split each anchor's members into tiles and create a region per tile pair to be compared."""
    anchor_groups = materialize(
        assignments.groupBy("region", "anchor").agg(_n_tiles(region_bytes))
    )
    anchors_by_region = anchor_groups.groupBy("region").agg(
        F.expr("collect_list(struct(anchor, n_tiles)) AS others")
    )
    return (
        lookup_join(
            lookup_join(assignments, anchor_groups, ["region", "anchor"]),
            anchors_by_region,
            "region",
        )
        .withColumn("own", F.expr("array(anchor, pmod(xxhash64(node), n_tiles))"))
        .withColumn("other", F.explode("others"))
        .filter(f"anchor = {NO_ANCHOR} OR other.anchor <> anchor")
        .withColumn("tile", F.expr("explode(sequence(0, other.n_tiles - 1))"))
        .withColumn("other", F.expr("array(other.anchor, tile)"))
        .selectExpr(
            "xxhash64(region, least(own, other), greatest(own, other)) AS region",
            *MEMBER_COLUMNS,
            "own <= other AS at_home",
        )
    )
