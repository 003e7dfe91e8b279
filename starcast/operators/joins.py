"""Equi-joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.storage import materialize, materialize_with_metrics

# Target number of joined rows per task.
TILE_PAIRS = 1_000_000
# Joins with at most this many output rows are fast even in a single task.
SMALL_JOIN_THRESHOLD = 4 * TILE_PAIRS
MAX_PARTITIONS = 200_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key, or at most a few.

    Adaptive query execution splits a skewed partition only if the join has its own shuffles, not
    ones shared with an upstream or downstream aggregation. An extra join key derived from the real
    ones guarantees that, and being nearly constant it adds very little to a compressed shuffle.
    Spark still broadcasts the lookup table if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Equal values of different types hash differently, so cast both sides to their common type.
    common_dtypes = (
        df.selectExpr(*join_keys).union(lookup_df.selectExpr(*join_keys)).dtypes
    )
    extra_key_expr = f"hash({', '.join(f'cast({key} AS {dtype})' for key, dtype in common_dtypes)}) = 0 AS _route"
    joined = df.selectExpr("*", extra_key_expr).join(
        lookup_df.selectExpr("*", extra_key_expr), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def grouped_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    size_estimates: DataFrame,
    how: str = "left",
    tile_pairs: int = TILE_PAIRS,
) -> DataFrame:
    """Join like ``lookup_join``, but co-locate rows that share the first join key (a *group*).

    Rows that are produced and shuffled together compress far better, and later per-group work can
    be combined map-side. ``size_estimates`` has two columns, a group key and a row count; a group's
    counts should sum to roughly its rows on both sides. Groups larger than ``tile_pairs`` are
    partitioned by all join keys instead. The keys must have the same types on both sides.
    """
    group_key, spark = on[0], df.sparkSession
    group_sizes = (
        size_estimates.toDF(group_key, "_work")
        .groupBy(group_key)
        .agg(F.expr("sum(double(_work)) AS _work"))
    )
    n_partitions, skewed_groups = _estimate_tasks_and_skew(group_sizes, tile_pairs)
    n_partitions = max(
        n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    hash_expr = f"hash({group_key})"
    if skewed_groups is not None:
        skewed_groups = materialize(skewed_groups)
        df, lookup_df = (
            lookup_join(side, skewed_groups, group_key) for side in (df, lookup_df)
        )
        hash_expr = f"if(_work IS NULL, {hash_expr}, hash({', '.join(on)}))"
    df, lookup_df = (
        side.withColumn("_task", F.expr(f"pmod({hash_expr}, {n_partitions})"))
        .drop("_work")
        .repartitionById(n_partitions, "_task")
        for side in (df, lookup_df)
    )
    return df.join(lookup_df.hint("merge"), [*on, "_task"], how).drop("_task")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    at_most: float = math.inf,
    tile_pairs: int = TILE_PAIRS,
) -> DataFrame:
    """Run a many-to-many inner join, distributing the output evenly across tasks.

    Spark sizes tasks by their input, which is a poor estimate for a join that fans out. The output
    rows per key are therefore counted first, unless ``at_most``, a known upper bound on the total
    output, shows that the join is small. Keys that exceed ``tile_pairs`` are salted on both sides
    into a grid of tiles of about that size, so that each pair of rows matches in exactly one tile.
    """
    return tiled_join_with_task_count(left, right, on, at_most, tile_pairs)[0]


def tiled_join_with_task_count(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    at_most: float = math.inf,
    tile_pairs: int = TILE_PAIRS,
) -> tuple[DataFrame, int]:
    """Return the result of ``tiled_join`` and the number of tasks its output needs."""
    join_keys = list(on)
    n_partitions = left.sparkSession.sparkContext.defaultParallelism
    if at_most > SMALL_JOIN_THRESHOLD:
        n_partitions, skewed_keys = _estimate_tasks_and_skew(
            _compute_key_sizes(left, right, on), tile_pairs
        )
        if skewed_keys is not None:
            grids = materialize(_compute_tile_grids(skewed_keys, on, tile_pairs))
            left = _add_salt(left, grids, on, own="_row", other="_column")
            right = _add_salt(right, grids, on, own="_column", other="_row")
            join_keys += ["_row", "_column"]
    left, right = (df.repartition(n_partitions, *join_keys) for df in (left, right))
    return (
        left.join(right.hint("merge"), join_keys).drop("_row", "_column"),
        n_partitions,
    )


def _estimate_tasks_and_skew(
    key_sizes: DataFrame, tile_pairs: int
) -> tuple[int, DataFrame | None]:
    """Return the task count for the total ``_work``, and the keys too large for one task or None."""
    n_cores = key_sizes.sparkSession.sparkContext.defaultParallelism
    key_sizes, metrics = materialize_with_metrics(
        key_sizes, total="coalesce(sum(_work), 0)", largest="coalesce(max(_work), 0)"
    )
    n_waves = max(1, math.ceil(metrics["total"] / (tile_pairs * n_cores)))
    skewed_keys = (
        key_sizes.filter(f"_work > {tile_pairs}")
        if metrics["largest"] > tile_pairs
        else None
    )
    return min(n_waves * n_cores, MAX_PARTITIONS), skewed_keys


def _compute_key_sizes(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each key's row count on each side, and its ``_work``: input rows plus output rows."""
    return (
        left.selectExpr(*on, "1D AS _left", "0D AS _right")
        .union(right.selectExpr(*on, "0D", "1D"))
        .groupBy(*on)
        .agg(F.expr("sum(_left) AS _left"), F.expr("sum(_right) AS _right"))
        .selectExpr("*", "_left * _right + _left + _right AS _work")
    )


def _compute_tile_grids(
    key_sizes: DataFrame, on: Sequence[str], tile_pairs: int
) -> DataFrame:
    """Return the tile grid dimensions for each skewed key; zero if one side lacks the key."""
    tile_side = math.sqrt(tile_pairs)

    def build_tile_count_expr(own: str, other: str) -> str:
        return f"int(ceil({own} * least({other}, {tile_side}D) / {tile_pairs}))"

    return key_sizes.selectExpr(
        *on,
        f"{build_tile_count_expr('_left', '_right')} AS _rows",
        f"{build_tile_count_expr('_right', '_left')} AS _columns",
    )


def _add_salt(
    df: DataFrame, grids: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Hash each row to one salt on the ``own`` grid axis, and replicate it along the ``other``."""
    return (
        lookup_join(df, grids, on)
        .filter("_rows IS NULL OR _rows > 0")
        .selectExpr(
            *df.columns,
            f"pmod(hash({', '.join(df.columns)}), coalesce({own}s, 1)) AS {own}",
            f"explode(sequence(0, coalesce({other}s, 1) - 1)) AS {other}",
        )
    )
