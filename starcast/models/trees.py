"""Symmetric (oblivious) regression trees and the NumPy routines that tasks run on each row block.

A symmetric tree applies the same split to all rows at each level, so the split outcomes form the
bits of the leaf index. A feature matrix has shape ``(n_features, n_rows)`` and holds float32 values
or bin indices. Missing values are encoded as negative infinity, below every threshold.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps empty leaves at 0 when L2 regularization is disabled.
MIN_PENALTY = 1e-9
# Leaf values and residuals are multiples of this, so their sums do not depend on summation order.
LEAF_UNIT = 2.0**-32
# Each pass counts rows per leaf pair for every pair of its trees. This caps the total leaf pairs.
MAX_LEAF_PAIRS = 1 << 25

# The split features, thresholds and leaf values of a forest, each with one row per tree.
TreeArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        subsample: the fraction of rows sampled in each round.
        l2: the L2 penalty on leaf values, added to each leaf's row count.
        rounds_per_pass: the number of trees started and finished in each pass over the data. Lower
            values train more slowly but choose splits from more recent residuals.
        n_thresholds: the number of quantiles per feature used as candidate split thresholds.
    """

    rounds: int = 1000
    depth: int = 10
    learning_rate: float = 0.04
    subsample: float = 0.8
    l2: float = 0.2
    seed: int = 42
    rounds_per_pass: int = 8
    n_thresholds: int = 31

    def __post_init__(self) -> None:
        if (
            min(self.rounds, self.rounds_per_pass) < 1
            or not 1 <= self.n_thresholds <= 255
        ):
            raise ValueError(
                "rounds and rounds_per_pass must be positive, n_thresholds 1 to 255"
            )
        if not 1 <= self.depth <= 16:
            raise ValueError("depth must be between 1 and 16")
        if not (
            0 < self.learning_rate <= 1 and 0 < self.subsample <= 1 and self.l2 >= 0
        ):
            raise ValueError(
                "learning_rate and subsample must be in (0, 1], and l2 not negative"
            )
        if math.comb(self.rounds_per_pass, 2) * 4**self.depth > MAX_LEAF_PAIRS:
            raise ValueError(f"Trees of depth {self.depth} need fewer rounds_per_pass")

    @property
    def penalty(self) -> float:
        """The effective L2 penalty added to each leaf's row count."""
        return max(self.l2, MIN_PENALTY)


def to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length feature vectors to a feature matrix."""
    flat = vectors.flatten().fill_null(-np.inf).to_numpy()
    return np.ascontiguousarray(flat.reshape(len(vectors), -1).T)


def quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of ``LEAF_UNIT``."""
    return np.round(values / LEAF_UNIT) * LEAF_UNIT


def pack_block(
    block_id: int, values: np.ndarray, labels: np.ndarray, random_draws: np.ndarray
) -> pa.Table:
    """Serialize a block to one row of bytes, which Spark passes to tasks without conversion."""
    arrays = {"values": values, "labels": labels, "draws": random_draws}
    return pa.table(
        {
            "block": [block_id],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each packed block's ID, feature matrix, labels and fixed per-row random numbers."""
    for batch in batches:
        columns = batch.select(["block", "values", "labels", "draws"]).columns
        for block_id, values, labels, random_draws in zip(*columns):
            labels = np.frombuffer(labels.as_py())
            random_draws = np.frombuffer(random_draws.as_py(), np.uint64)
            values = np.frombuffer(values.as_py(), np.float32).reshape(-1, len(labels))
            yield block_id.as_py(), values, labels, random_draws


def compute_leaf_indices(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index in a single tree."""
    leaf_indices = np.zeros(values.shape[1], np.uint8)
    for level, (feature, threshold) in enumerate(zip(features.tolist(), thresholds)):
        # uint8 is much faster and is wide enough for the first eight levels.
        leaf_indices = leaf_indices.astype(np.uint16) if level == 8 else leaf_indices
        leaf_indices += leaf_indices
        leaf_indices += (values[feature] > threshold).view(np.uint8)
    return leaf_indices.astype(np.intp)


def predict_per_tree(values: np.ndarray, forest: TreeArrays) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the prediction for every row."""
    for features, thresholds, leaf_values in zip(*forest):
        yield leaf_values.take(compute_leaf_indices(values, features, thresholds))


def predict_forest(values: np.ndarray, forest: TreeArrays) -> np.ndarray:
    """Return the sum of all tree outputs for each row."""
    total = np.zeros(values.shape[1])
    for output in predict_per_tree(values, forest):
        total += output
    return total


def predict_grid(
    row_values: np.ndarray, column_values: np.ndarray, forest: TreeArrays
) -> np.ndarray:
    """Compute ``predict_forest`` for the cross product of two matrices with disjoint features.

    Each side must have missing values for the other's features. A missing value contributes a 0
    bit, so a pair's leaf index is the sum of the two sides' leaf indices.
    """
    total = np.zeros((row_values.shape[1], column_values.shape[1]))
    for *splits, leaf_values in zip(*forest):
        unique_leaves, inverse = np.unique(
            compute_leaf_indices(row_values, *splits), return_inverse=True
        )
        total += leaf_values[
            unique_leaves[:, None] + compute_leaf_indices(column_values, *splits)
        ][inverse]
    return total
