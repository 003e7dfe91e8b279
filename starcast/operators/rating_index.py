"""Indexed rating matrix for similarity and neighbourhood-based collaborative filtering.

Collaborative filtering compares one side of the matrix, the *entities*, through the other, the
*pivots*: users through the businesses they rated, or businesses through their raters. In both
cases, a pivot's entities are called its raters. Ids are encoded as 64-bit codes, because downstream
joins process many times more rows than there are ratings.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.joins import SMALL_JOIN_THRESHOLD, TILE_PAIRS, lookup_join
from starcast.operators.keyed import get_top_k_per_key
from starcast.operators.ratings import filter_labelled
from starcast.session import map_concurrently, run_concurrently
from starcast.sources.key_partitions import KeyPartitionedTable
from starcast.sources.text_output import resolve_output_path, replacing
from starcast.storage import (
    create_file,
    materialize,
    materialize_with_metrics,
    read_file,
)

METADATA_FILE = "index.json"
# Default maximum number of neighbours that a saved index supports.
SAVED_NEIGHBOURS = 100
# Offset between consecutive partitions in Spark's monotonically_increasing_id().
ROW_ID_PARTITION_STRIDE = 1 << 33


@dataclass(frozen=True)
class Axis:
    """Names of the id columns that hold the entities being compared and the pivots."""

    entity: str
    pivot: str


BY_USER = Axis(entity="user_id", pivot="business_id")
BY_BUSINESS = Axis(entity="business_id", pivot="user_id")


@dataclass(frozen=True)
class RatingIndex:
    """Three materialized tables that describe the rating matrix along one axis.

    Attributes:
        entities: the id, its code ``entity``, ``mean``, ``n_pivots``, a ``digest`` of its ratings
            and its *anchor*: its most-rated pivot, with ``anchor_stars``. Codes preserve the sort
            order of the ids. The mean is ``stars_total / n_ratings``.
        pivots: the id, its code ``pivot``, ``pivot_mean`` and ``popularity``, its rating count,
            which is an upper bound on its number of raters.
        cells: ``pivot``, ``entity`` and the latest ``stars``, with the entity's mean, pivot count
            and anchor, and whether it is ``eligible`` as a neighbour.
        rater_pairs: the sum of squared popularities, an upper bound on the cells' self-join size.
        top: the maximum number of neighbours a search may keep, or None if unlimited.
        files: for a saved index, the tables above, each entity's ``histories`` and the code-to-id
            lookup tables, partitioned by key.
    """

    axis: Axis
    entities: DataFrame
    pivots: DataFrame
    cells: DataFrame
    n_entities: int
    rater_pairs: float
    top: int | None = None
    files: Mapping[str, KeyPartitionedTable] | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingIndex:
        """Load the index most recently saved at ``path``."""
        path = resolve_output_path(spark, path)
        axis, *stats, layouts = json.loads(read_file(spark, f"{path}/{METADATA_FILE}"))
        files = {
            name: KeyPartitionedTable.open(spark, f"{path}/{name}", **layouts[name])
            for name in layouts
        }
        tables = (files[name].all_rows() for name in ("entities", "pivots", "cells"))
        return cls(Axis(*axis), *tables, *stats, files)

    def save(self, path: str, max_neighbours: int = SAVED_NEIGHBOURS) -> None:
        """Overwrite the index at ``path``, so that later jobs can score without reading ratings."""
        spark = self.cells.sparkSession
        index = self.for_top(self.top or max_neighbours)
        entity_totals = index.entities.select(
            "entity", index.axis.entity, "stars_total", "n_ratings"
        )
        tables = {
            "entities": (index.entities, index.axis.entity),
            "pivots": (index.pivots, index.axis.pivot),
            "cells": (index.cells, "pivot"),
            "histories": (index.cells.select("entity", "pivot"), "entity"),
            "entity_ids": (entity_totals, "entity"),
            "pivot_ids": (index.pivots, "pivot"),
        }
        with replacing(spark, path, (*tables, METADATA_FILE)) as output_dir:

            def write_table(name: str) -> tuple[str, dict]:
                df, key = tables[name]
                return name, KeyPartitionedTable.write(df, f"{output_dir}/{name}", key)

            layouts = dict(map_concurrently(spark, write_table, tables))
            metadata = [
                astuple(index.axis),
                index.n_entities,
                index.rater_pairs,
                index.top,
            ]
            create_file(
                spark, f"{output_dir}/{METADATA_FILE}", json.dumps([*metadata, layouts])
            )

    def for_pairs(self, pairs: DataFrame) -> RatingIndex:
        """Read only the part of a saved index needed to score ``pairs``.

        This covers the pairs' ids and the cells of every pivot that they reference or that their
        entities rated. An index that is not backed by files is returned unchanged.
        """
        if self.files is None:
            return self
        ids = materialize(pairs.select(*astuple(self.axis)))
        entities, pivots = run_concurrently(
            pairs.sparkSession,
            lambda: materialize(self.files["entities"].rows_of(ids)),
            lambda: materialize(self.files["pivots"].rows_of(ids)),
        )
        rated_pivots = self.files["histories"].rows_of(entities).select("pivot")
        required_pivots = materialize(
            rated_pivots.union(pivots.select("pivot")).distinct()
        )
        cells, metrics = materialize_with_metrics(
            self.files["cells"].rows_of(required_pivots), n="count(*)"
        )
        rater_pairs = min(self.rater_pairs, metrics["n"] ** 2)
        tables = {"entities": entities, "pivots": pivots, "cells": cells}
        return replace(self, **tables, rater_pairs=rater_pairs, files=None)

    def encode(self, pairs: DataFrame) -> DataFrame:
        """Add the codes, means and counts for each pair's ids; null for unknown ids."""
        entities = self.entities.select(self.axis.entity, "entity", "mean", "n_pivots")
        return lookup_join(
            lookup_join(pairs, entities, self.axis.entity), self.pivots, self.axis.pivot
        )

    def name_entities(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Decode entity code columns to ids, given as ``code_column="id_column"``."""
        for code_col, id_col in column_mapping.items():
            ids = self.entities.selectExpr(
                f"entity AS {code_col}", f"{self.axis.entity} AS {id_col}"
            )
            df = lookup_join(df, ids, code_col).drop(code_col)
        return df

    def name_pivots(self, df: DataFrame) -> DataFrame:
        """Decode the ``pivot`` column to the original ids."""
        return lookup_join(
            df, self.pivots.select("pivot", self.axis.pivot), "pivot"
        ).drop("pivot")

    def for_top(self, k: int) -> RatingIndex:
        """Prune the index for a top-``k`` neighbour search that breaks ties by smallest id.

        Entities with identical ratings and mean, such as cloned accounts, tie in every comparison.
        Only the first ``k`` of them can be selected, so the rest are marked ineligible.
        """
        if self.top is not None and k > self.top:
            raise ValueError(f"This index serves at most {self.top} neighbours")
        if self.top is not None or self.rater_pairs <= SMALL_JOIN_THRESHOLD:
            return self
        eligible_entities = get_top_k_per_key(
            self.entities, ["digest", "mean"], ["entity"], k, "place"
        )
        eligible_entities, metrics = materialize_with_metrics(
            eligible_entities.select("entity", "place"), n="count(*)"
        )
        if metrics["n"] == self.n_entities:
            return replace(self, top=k)
        flagged_cells = lookup_join(self.cells, eligible_entities, "entity")
        flagged_cells = flagged_cells.withColumn(
            "eligible", F.col("place").isNotNull()
        ).drop("place")
        return replace(self, cells=materialize(flagged_cells), top=k)

    def around(self, requests: DataFrame) -> RatingIndex:
        """Filter the cells to pivots that are requested or were rated by a requesting entity.

        Joins for a small batch of requests then shuffle only those cells.
        """
        if self.rater_pairs <= SMALL_JOIN_THRESHOLD:
            return self
        rated_cells = lookup_join(
            self.cells, requests.select("entity").distinct(), "entity", "left_semi"
        )
        required_pivots = materialize(
            rated_cells.select("pivot").union(requests.select("pivot")).distinct()
        )
        return replace(
            self,
            cells=materialize(
                lookup_join(self.cells, required_pivots, "pivot", "left_semi")
            ),
        )


def index_ratings(ratings: DataFrame, axis: Axis = BY_USER) -> RatingIndex:
    """Build the index from rows of ``seq``, ``user_id``, ``business_id`` and ``stars``."""
    labelled = filter_labelled(ratings)
    pivots, pivot_metrics = _assign_dense_codes(
        labelled.groupBy(axis.pivot)
        .agg(F.expr("avg(stars) AS pivot_mean"), F.expr("count(*) AS popularity"))
        .selectExpr("*", "monotonically_increasing_id() AS pivot"),
        "pivot",
        n_pivots="count(*)",
        rater_pairs="coalesce(sum(pow(popularity, 2)), 0)",
    )
    # Co-locating an entity's ratings compresses its repeated id to little more than one copy. Salting
    # by pivot bounds the pivots per slice, so a very active entity is still spread over tasks.
    n_salts = 1 + pivot_metrics.pop("n_pivots") // TILE_PAIRS
    latest_ratings = materialize(
        lookup_join(labelled, pivots, axis.pivot)
        .withColumn("slice", F.expr(f"pmod(hash(pivot), {n_salts})"))
        .repartition(axis.entity, "slice")
        .groupBy(axis.entity, "slice", "pivot", "popularity")
        .agg(
            F.expr("max_by(stars, seq) AS stars"),
            F.expr("sum(stars) AS total"),
            F.expr("count(*) AS n"),
        )
        .drop("slice")
        .sortWithinPartitions(axis.entity)
    )
    entities, entity_metrics = _assign_dense_codes(
        _aggregate_entities(latest_ratings, axis), "entity", n_entities="count(*)"
    )
    cells = materialize(
        lookup_join(latest_ratings, entities, axis.entity).select(
            "pivot", "entity", "stars", "mean", "n_pivots", "anchor", "anchor_stars"
        )
    ).withColumn("eligible", F.lit(True))
    return RatingIndex(axis, entities, pivots, cells, **entity_metrics, **pivot_metrics)


def _assign_dense_codes(
    df: DataFrame, code_col: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``df``, compute ``aggregates`` and compact the row ids in ``code_col``.

    Order is preserved. Codes that differ only in their lowest bytes compress better in a shuffle.
    """
    offset_expr = f"{code_col} % {ROW_ID_PARTITION_STRIDE}"
    df, metrics = materialize_with_metrics(
        df, last=f"coalesce(max({offset_expr}), 0)", **aggregates
    )
    dense_code_expr = f"{code_col} div {ROW_ID_PARTITION_STRIDE} * {metrics['last'] + 1} + {offset_expr}"
    return df.withColumn(code_col, F.expr(dense_code_expr)), {
        name: metrics[name] for name in aggregates
    }


def _aggregate_entities(latest_ratings: DataFrame, axis: Axis) -> DataFrame:
    # Two independent 64-bit hashes make collisions negligible, so equal digests mean equal ratings.
    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({seed}, pivot, stars))" for seed in (1, 2)
    )
    return (
        latest_ratings.groupBy(axis.entity)
        .agg(
            F.expr("sum(total) AS stars_total"),
            F.expr("sum(n) AS n_ratings"),
            F.expr("count(*) AS n_pivots"),
            F.expr(f"struct({hash_exprs}) AS digest"),
            F.expr("max(struct(popularity, pivot, stars)) AS most_rated"),
        )
        .orderBy(axis.entity)
        .selectExpr(
            axis.entity,
            "monotonically_increasing_id() AS entity",
            "stars_total / n_ratings AS mean",
            "stars_total",
            "n_ratings",
            "n_pivots",
            "digest",
            "most_rated.pivot AS anchor",
            "most_rated.stars AS anchor_stars",
        )
    )
