"""Deduplicate, merge and rank rows by key without collecting all of a key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.session import create_small_df
from starcast.storage import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the latest row per key, without ``order_by``. Nulls are not filled from earlier rows."""
    value_cols = ", ".join(name for name in df.columns if name not in (*keys, order_by))
    latest = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({value_cols}), {order_by}) AS _last")
    )
    return latest.select(*keys, "_last.*")


def get_top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_in_order(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both tables, rewriting ``seq`` so that all of ``updates`` sorts after ``history``."""
    ordered_history, ordered_updates = (
        df.withColumn("seq", F.expr(f"struct({part} AS part, seq AS position)"))
        for part, df in enumerate((history, updates))
    )
    return ordered_history.union(ordered_updates.select(history.columns))


def full_outer_join_all(key: str, dfs: Sequence[DataFrame]) -> DataFrame:
    """Full outer join, in one shuffle, tables with one row per key and disjoint value columns."""
    unioned = stack(dfs)
    aggregates = [
        F.expr(f"max({name}) AS {name}") for name in unioned.columns if name != key
    ]
    return unioned.groupBy(key).agg(*aggregates)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer column ``amount``, ordered by ``order_by``.

    The table is range-partitioned and the partitions are summed in parallel. Only one total per
    partition is collected to the driver, to compute each partition's starting offset.
    """
    range_partitioned = df.repartitionByRange(*order_by)
    with_partition_id = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_totals = dict(
        sorted(with_partition_id.groupBy("_slice").agg(F.sum(amount)).collect())
    )
    offsets = zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    offsets = create_small_df(df.sparkSession, offsets, "_slice int, _start bigint")
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_partition_id.join(F.broadcast(offsets), "_slice")
        .withColumn(output_col, F.col("_start") + F.sum(amount).over(running_window))
        .drop("_slice", "_start")
    )


def collect_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    entry_cols: Sequence[str],
    max_entries: int | None = None,
) -> DataFrame:
    """Collect ``entry_cols`` into a sorted array of structs, ``entries``, for each key.

    The first entry column must be unique within a key. With ``max_entries``, each list is split
    into consecutive rows of at most that many entries, numbered from 0 in ``chunk``, so no task
    builds a longer array. Otherwise a single row holds the key's entire list.
    """
    keys = list(keys)
    entries = F.sort_array(F.collect_list(F.struct(*entry_cols))).alias("entries")
    if max_entries is None:
        return df.groupBy(*keys).agg(entries)
    numbered = materialize(
        with_running_total(df, [*keys, entry_cols[0]], F.lit(1), "_place")
    )
    key_offsets = numbered.groupBy(*keys).agg(F.expr("min(_place) AS _first"))
    chunk = F.expr(f"(_place - _first) div {max_entries} AS chunk")
    return lookup_join(numbered, key_offsets, keys).groupBy(*keys, chunk).agg(entries)
