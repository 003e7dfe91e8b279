"""The fitted forest model and the packed block format used for training and evaluation."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.models import trees
from starcast.storage import enable_checkpoints

MAX_BLOCK_ROWS = 32_768
MIN_BLOCK_ROWS = 256
# Round the block count up to a multiple of this so that small inputs still train in parallel.
BLOCK_MULTIPLE = 8
MAX_BLOCKS_PER_TASK = 32

BLOCK_SCHEMA = "block bigint, values binary, labels binary, draws binary"
FOREST_SCHEMA = (
    "tree int, features array<int>, thresholds array<float>, leaves array<double>"
)


@dataclass(frozen=True)
class Blocks:
    """Labelled rows, checkpointed as one row per ``block`` of packed ``values`` and ``labels``."""

    packed: DataFrame
    n_blocks: int
    n_rows: int
    mean_label: float


@dataclass(frozen=True, eq=False)
class Forest:
    """A base prediction plus a sum of symmetric trees. Each array has one row per tree."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def from_table(cls, base: float, table: DataFrame) -> Forest:
        """Build a forest from a table with one row per tree, as produced by ``to_table``."""
        rows = table.toArrow().sort_by("tree")
        return cls(
            base,
            *(_to_matrix(rows[name]) for name in ("features", "thresholds", "leaves")),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree, with its splits from the root down and its leaf values."""
        columns = {
            "tree": np.arange(len(self.leaves), dtype=np.int32),
            "features": list(self.features),
            "thresholds": list(self.thresholds),
            "leaves": list(self.leaves),
        }
        return spark.createDataFrame(pa.table(columns), FOREST_SCHEMA)

    def scaled(self, factor: float) -> Forest:
        """Return a forest whose predictions are multiplied by ``factor``."""
        return Forest(
            factor * self.base, self.features, self.thresholds, factor * self.leaves
        )

    def first_trees(self, n_trees: int) -> Forest:
        """Return the forest truncated to its first ``n_trees`` trees."""
        arrays = (self.features, self.thresholds, self.leaves)
        return Forest(self.base, *(array[:n_trees] for array in arrays))

    @cached_property
    def shipped(self) -> Broadcast:
        """Broadcast the tree arrays. Their size is bounded by the settings, not the data volume."""
        arrays = (self.features, self.thresholds, self.leaves)
        return SparkSession.active().sparkContext.broadcast(arrays)

    def predict(self, vector: Column) -> Column:
        """Return predictions for a column of feature vectors, computed in Arrow batches."""
        base, broadcast = self.base, self.shipped

        @F.arrow_udf("double")
        def boosted_trees(vectors: pa.Array) -> pa.Array:
            return pa.array(
                base
                + trees.predict_forest(
                    trees.to_feature_matrix(vectors), broadcast.value
                )
            )

        return boosted_trees(vector)


def get_num_blocks(n_rows: int) -> int:
    """Return the number of blocks for ``n_rows`` rows, independent of cluster size."""
    target_blocks = BLOCK_MULTIPLE * math.ceil(
        n_rows / (BLOCK_MULTIPLE * MAX_BLOCK_ROWS)
    )
    return max(1, min(target_blocks, n_rows // MIN_BLOCK_ROWS))


def pack_blocks(
    df: DataFrame, n_rows: int, mean_label: float, n_blocks: int | None = None
) -> Blocks:
    """Hash-partition rows of feature ``vector`` and ``label`` into blocks by a unique ``seq``."""
    spark = df.sparkSession
    n_blocks = n_blocks or get_num_blocks(n_rows)
    cores = spark.sparkContext.defaultParallelism
    n_tasks = max(min(n_blocks, cores), math.ceil(n_blocks / MAX_BLOCKS_PER_TASK))

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        values = trees.to_feature_matrix(block["vector"].combine_chunks())
        labels = block["label"].to_numpy()
        draws = block["draw"].to_numpy()
        return trees.pack_block(block["block"][0].as_py(), values, labels, draws)

    enable_checkpoints(spark)
    packed_df = (
        df.selectExpr("xxhash64(seq) AS draw", "vector", "double(label) AS label")
        .selectExpr("*", f"pmod(draw, {n_blocks}) AS block")
        .selectExpr("*", f"int(block % {n_tasks}) AS task")
        .repartitionById(n_tasks, "task")
        .groupBy("task", "block")
        .applyInArrow(pack, BLOCK_SCHEMA)
        .checkpoint()
    )
    return Blocks(packed_df, n_blocks, n_rows, mean_label)


def compute_learning_curve(forest: Forest, blocks: Blocks) -> DataFrame:
    """Compute the RMSE over ``blocks`` after each boosting round (``iter``) in a single pass."""
    base = forest.base
    broadcast = forest.shipped
    n_rounds = len(forest.leaves)

    def sum_squared_errors(batches):
        totals = np.zeros(n_rounds)
        for _, values, labels, _ in trees.unpack_blocks(batches):
            residuals = labels - base
            for tree, output in enumerate(
                trees.predict_per_tree(values, broadcast.value)
            ):
                residuals -= output
                totals[tree] += np.square(residuals).sum()
        yield pa.record_batch(
            {"iter": np.arange(n_rounds, dtype=np.int32), "squared": totals}
        )

    return (
        blocks.packed.mapInArrow(sum_squared_errors, "iter int, squared double")
        .groupBy("iter")
        .agg(F.expr(f"sqrt(sum(squared) / {max(1, blocks.n_rows)}) AS rmse"))
        .selectExpr("iter", f"{blocks.n_rows}L AS n_rows", "rmse")
    )


def compute_permutation_errors(forest: Forest, blocks: Blocks, seed: int) -> DataFrame:
    """Compute the total squared error and its increase (``growth``) when each feature is permuted.

    Returns one row per ``feature_index``. Blocks are random samples, so permuting within a block
    gives every row the value of another random row. Only trees that split on the feature are
    re-evaluated.
    """
    base, broadcast = forest.base, forest.shipped

    def compute_block_errors(batches):
        for block, values, labels, _ in trees.unpack_blocks(batches):
            residuals = labels - base - trees.predict_forest(values, broadcast.value)
            rng = np.random.default_rng([seed, block])
            error_increase = np.zeros(len(values))
            for feature in range(len(values)):
                uses_feature = (broadcast.value[0] == feature).any(axis=1)
                subforest = tuple(array[uses_feature] for array in broadcast.value)
                permuted = values.copy()
                permuted[feature] = rng.permutation(values[feature])
                delta = trees.predict_forest(values, subforest) - trees.predict_forest(
                    permuted, subforest
                )
                error_increase[feature] = (delta * (2 * residuals + delta)).sum()
            yield pa.record_batch(
                {
                    "feature_index": np.arange(len(values), dtype=np.int32),
                    "squared": np.full(len(values), np.square(residuals).sum()),
                    "growth": error_increase,
                }
            )

    return (
        blocks.packed.mapInArrow(
            compute_block_errors, "feature_index int, squared double, growth double"
        )
        .groupBy("feature_index")
        .agg(F.expr("sum(squared) AS squared"), F.expr("sum(growth) AS growth"))
    )


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )
