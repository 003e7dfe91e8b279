"""ID-encoded ratings, partitioned and cached for iterative model training.

Ratings are partitioned once by one ID column, ``key``. Each iteration then shuffles only the
updated table: its row for each ``other`` ID is sent once to every partition that has ratings for
that ID.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.models.id_codes import IdCodes
from starcast.operators.joins import lookup_join
from starcast.schema import PAIR_KEY
from starcast.storage import materialize

MIN_TASK_RATINGS = 1 << 15
MAX_TASK_RATINGS = 1 << 22

# Adds a column for each named SQL expression, holding its sum over all ratings with the same key.
WithSums = Callable[[DataFrame, dict[str, str]], DataFrame]


@dataclass(frozen=True)
class PartitionedRatings:
    """Cached ratings and their routing table.

    Attributes:
        rows: the ratings, with their partition ID in ``task``.
        routes: the partition IDs (``tasks``) that contain each ``other`` ID.
    """

    rows: DataFrame
    routes: DataFrame
    codes: IdCodes
    key: str
    other: str
    n_tasks: int

    def beside(self, lookup: DataFrame) -> DataFrame:
        """Left join ``lookup`` on the ``other`` ID without shuffling the ratings."""
        replicated = (
            lookup.join(self.routes, self.other)
            .selectExpr(*lookup.columns, "explode(tasks) AS task")
            .repartitionById(self.n_tasks, "task")
        )
        return self.rows.join(replicated.hint("merge"), [self.other, "task"], "left")

    def sums(self, df: DataFrame, exprs: dict[str, str]) -> DataFrame:
        """Sum each named SQL expression by key."""
        return df.groupBy(self.key).agg(
            *(F.sum(F.expr(exprs[name])).alias(name) for name in exprs)
        )

    def per_key(
        self, df: DataFrame, transform: Callable[[DataFrame, WithSums], DataFrame]
    ) -> DataFrame:
        """Apply a transform that needs per-key sums, using a join for hot keys and a window otherwise."""
        window = Window.partitionBy("task", self.key)

        def add_window_sums(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
            return df.withColumns(
                {name: F.sum(F.expr(exprs[name])).over(window) for name in exprs}
            )

        def add_joined_sums(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
            return lookup_join(df, self.sums(df, exprs), self.key)

        return self.codes.per_id(
            df,
            self.key,
            lambda subset: transform(subset, add_window_sums),
            lambda subset: transform(subset, add_joined_sums),
        )


@contextmanager
def resident(
    ratings: DataFrame, codes: IdCodes, key: str
) -> Iterator[PartitionedRatings]:
    """Partition materialized ratings by ``key`` and cache them for the duration of the context.

    Ratings with a hot key are partitioned by the other ID instead, to avoid skew.
    """
    (other_key,) = set(PAIR_KEY) - {key}
    n_ratings = ratings.count()
    n_cores = ratings.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_ratings / (n_cores * MAX_TASK_RATINGS))
    n_tasks = max(2, min(n_tasks, n_ratings // MIN_TASK_RATINGS))
    partition_expr = f"pmod(hash(if({key} > 0, {key}, {other_key})), {n_tasks}) AS task"
    partitioned = ratings.selectExpr("*", partition_expr).repartitionById(
        n_tasks, "task"
    )
    cached = partitioned.sortWithinPartitions(other_key, "task").persist()
    try:
        routes = (
            cached.select(other_key, "task")
            .distinct()
            .repartition(other_key)
            .groupBy(other_key)
        )
        routes = materialize(routes.agg(F.expr("collect_list(task) AS tasks")))
        yield PartitionedRatings(cached, routes, codes, key, other_key, n_tasks)
    finally:
        cached.unpersist()
