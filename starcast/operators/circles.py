"""Neighbour search that shuffles rater lists instead of entity pairs.

An entity's weights and candidates depend only on the rater lists of the pivots it rated or
requested. Requesting entities are partitioned into pools (the ``circle`` column) of bounded load,
and each pool receives one copy of every list its members need. Pairs are then generated, scored
and ranked within that task.

Entities with the same most-rated non-hot pivot tend to share other pivots too, so they are
co-located in one pool. This affects only how many list copies are shuffled, not the results.

A *hot* pivot has more raters than fit in one list. As in ``meetings``, two entities are not paired
on it if it is the anchor of both, so its anchored raters get a separate list key (the ``roll``
column).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import rater_lists
from starcast.operators.joins import MAX_PARTITIONS, TILE_PAIRS, lookup_join, tiled_join
from starcast.operators.keyed import stack
from starcast.operators.rating_index import RatingIndex
from starcast.storage import materialize, materialize_with_metrics

LIST_LENGTH = 1024
COPIES_PER_TASK = 1 << 14
# An entity that would be paired with more raters than this is not assigned to a pool.
MAX_LOAD = 2 * TILE_PAIRS
# Target load for a group of co-located entities. Larger groups are split by salting.
HOME_LOAD = TILE_PAIRS // 4


@dataclass(frozen=True)
class NeighbourPools:
    """Assignment of entities to pools, with the ratings needed to search them.

    Attributes:
        members: the materialized mapping from ``entity`` to its pool, ``circle``.
        cells: the index's ratings, with ``n_lists`` for hot pivots. Non-hot anchors are cleared.
        hot: the hot pivots and their ``n_lists``.
        has_all: whether every requesting entity was assigned to a pool.
    """

    members: DataFrame
    cells: DataFrame
    hot: DataFrame
    n_circles: int
    has_all: bool

    @classmethod
    def form(cls, index: RatingIndex, requests: DataFrame) -> NeighbourPools:
        """Assign the entities in ``requests`` to pools. Each request must have ``n_candidates``."""
        rater_counts = materialize(
            index.cells.groupBy("pivot").agg(
                F.expr("count_if(eligible) AS n_raters"),
                F.expr("count_if(eligible AND pivot <> anchor) AS n_unanchored"),
            )
        ).withColumn("is_hot", F.col("n_raters") > LIST_LENGTH)
        rating_loads = lookup_join(index.cells, rater_counts, "pivot").selectExpr(
            "entity",
            "if(is_hot AND pivot = anchor, n_unanchored, n_raters) + 1 AS load",
            "if(is_hot, NULL, pivot) AS home",
            # The fractional hash term breaks ties consistently across entities.
            "if(is_hot, NULL, n_raters) + double(hash(pivot)) / 1e10 AS appeal",
        )
        request_loads = requests.selectExpr(
            "entity", "n_candidates + 1 AS load", "true AS asks"
        )
        entity_loads, metrics = materialize_with_metrics(
            stack([rating_loads, request_loads])
            .groupBy("entity")
            .agg(
                F.expr("sum(double(load)) AS load"),
                F.expr("coalesce(max_by(home, appeal), -1) AS home"),
                F.expr("bool_or(asks) AS asks"),
            )
            .filter("asks"),
            total=f"coalesce(sum(if(load > {MAX_LOAD}, 0, load)), 0)",
            n_left_out=f"count_if(load > {MAX_LOAD})",
        )
        n_cores = requests.sparkSession.sparkContext.defaultParallelism
        n_pools = n_cores * max(1, math.ceil(metrics["total"] / (TILE_PAIRS * n_cores)))
        entity_loads = entity_loads.filter(f"load <= {MAX_LOAD}")
        salt_counts = entity_loads.groupBy("home").agg(
            F.expr(f"ceil(sum(load) / {HOME_LOAD}) AS n_parts")
        )
        pool_expr = (
            f"pmod(hash(home, pmod(xxhash64(entity), n_parts)), {n_pools}) AS circle"
        )
        members = materialize(
            lookup_join(entity_loads, salt_counts, "home").selectExpr(
                "entity", pool_expr
            )
        )
        n_lists_expr = f"ceil(n_raters / {LIST_LENGTH}) AS n_lists"
        hot_pivots = materialize(
            rater_counts.filter("is_hot").selectExpr("pivot", n_lists_expr)
        )
        cells = lookup_join(
            index.cells.filter("pivot IS NOT NULL"), hot_pivots, "pivot"
        )
        cells = lookup_join(cells, hot_pivots.toDF("anchor", "n_hot"), "anchor")
        anchor_columns = {
            "anchor": F.expr(f"if(n_hot IS NULL, {rater_lists.NO_CODE}, anchor)"),
            "anchor_stars": F.expr("if(n_hot IS NULL, 0D, anchor_stars)"),
        }
        return cls(
            members,
            cells.withColumns(anchor_columns),
            hot_pivots,
            n_pools,
            not metrics["n_left_out"],
        )

    def search(self, requests: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` candidates, with ``neighbour_rank``, for each pool member's request.

        Requests that are not ``scanned`` get no candidates. Instead, all of that member's
        correlations are returned once, as rows with a null ``pivot``.
        """
        rating_rows = self.cells.selectExpr(
            "entity",
            "pivot",
            "double(stars) AS stars",
            "anchor",
            "anchor_stars",
            "n_lists IS NOT NULL AND pivot <> anchor AS on_both_rolls",
        )
        request_rows = lookup_join(requests, self.hot, "pivot").selectExpr(
            "entity", "pivot", "mean", "scanned", "n_lists IS NOT NULL AS on_both_rolls"
        )
        list_keys_expr = (
            "if(on_both_rolls, array(2 * pivot, 2 * pivot + 1), array(2 * pivot))"
        )
        probes = materialize(
            lookup_join(
                stack([rating_rows, request_rows]), self.members, "entity", "inner"
            )
            .withColumn("roll", F.explode(F.expr(list_keys_expr)))
            .drop("pivot", "on_both_rolls")
        )
        required_lists = materialize(
            probes.filter("scanned IS NOT FALSE")
            .groupBy("roll", "circle")
            .agg(F.expr("bool_or(scanned) AS scanned"))
        )
        packed_lists = materialize(self._lists())
        replicated_lists = tiled_join(
            required_lists, packed_lists, ["roll"], tile_pairs=COPIES_PER_TASK
        ).selectExpr("circle", "roll", "raters", "if(scanned, means, NULL) AS means")
        n_partitions = min(self.n_circles, MAX_PARTITIONS)
        probes, replicated_lists = (
            df.repartitionById(n_partitions, "circle").groupBy("circle")
            for df in (probes, replicated_lists)
        )
        return probes.cogroup(replicated_lists).applyInArrow(
            lambda pool_probes, pool_lists: rater_lists.search(
                pool_probes, pool_lists, k
            ),
            rater_lists.NEIGHBOUR_SCHEMA,
        )

    def _lists(self) -> DataFrame:
        """Split each ``roll`` into bounded-length lists of packed ``raters`` and their ``means``."""
        entry_struct = "struct(anchor, double(stars) stars, anchor_stars, entity, coalesce(mean, 0D) mean)"
        pack_udf = F.arrow_udf(rater_lists.pack, "binary")
        return (
            self.cells.filter("eligible")
            .fillna({"entity": rater_lists.NO_CODE})
            .selectExpr(
                "2 * pivot + int(pivot = anchor) AS roll",
                "pmod(hash(entity), coalesce(n_lists, 1)) AS part",
                "*",
            )
            .repartition("roll", "part")
            .groupBy("roll", "part")
            .agg(F.expr(f"sort_array(collect_list({entry_struct})) AS entries"))
            .select(
                "roll",
                pack_udf(
                    *(f"entries.{name}" for name in rater_lists.RATER_DTYPE.names)
                ).alias("raters"),
                pack_udf("entries.mean").alias("means"),
            )
        )
