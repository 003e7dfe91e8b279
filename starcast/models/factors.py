"""Matrix factorization by alternating least squares (ALS).

Each half-step builds every id's normal equations with a plain aggregation and solves them. Spark
ML's ALS keeps all ratings of an id in one block; here the equations of skewed ids are partially
aggregated in the partitions that hold their ratings. Ratings of all other ids are partitioned by id
once, after which only vectors are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.embeddings import Embeddings, Residuals
from starcast.models.id_codes import IdCodes
from starcast.models.resident import PartitionedRatings, resident
from starcast.schema import PAIR_KEY
from starcast.storage import materialize

# Keeps the normal equations nonsingular for ids with few ratings when the penalty is zero.
MIN_PENALTY = 1e-9


def fit_factors(
    ratings: DataFrame,
    rank: int = 8,
    penalty: float = 0.25,
    iterations: int = 7,
    seed: int = 42,
    residuals: Residuals | None = None,
) -> Embeddings:
    """Learn an offset and a vector of length ``rank`` for each id in the current rating matrix.

    Pass precomputed ``residuals`` to share them between models trained on the same ratings.
    """
    if min(rank, iterations) < 1:
        raise ValueError("rank and iterations must be positive")
    residuals = residuals or Residuals.of(ratings, IdCodes.of(ratings))
    codes = residuals.codes
    residuals_df = residuals.rows.select(*PAIR_KEY, "residual")

    def run_half_step(side: PartitionedRatings, fixed_vectors: DataFrame) -> DataFrame:
        def solve_colocated(df: DataFrame) -> DataFrame:
            return solve_vectors(df, ["task", side.key], rank, penalty).drop("task")

        def solve_skewed(df: DataFrame) -> DataFrame:
            return solve_vectors(df, side.key, rank, penalty)

        return materialize(
            codes.per_id(
                side.beside(fixed_vectors), side.key, solve_colocated, solve_skewed
            )
        )

    # Scale the hashes so that the initial vectors have approximately unit norm.
    scale = (3 / rank) ** 0.5 / 2**63
    initial_values = (
        F.xxhash64(F.lit(seed), F.lit(i), "business_id") * scale for i in range(rank)
    )
    businesses = codes.tables["business_id"].select(
        F.col("code").alias("business_id"), F.array(*initial_values).alias("vector")
    )
    with (
        resident(residuals_df, codes, "user_id") as by_user,
        resident(residuals_df, codes, "business_id") as by_business,
    ):
        for _ in range(iterations):
            users = run_half_step(by_user, businesses)
            businesses = run_half_step(by_business, users)
    return Embeddings.combine(residuals.offsets, users, businesses).decoded(codes)


def solve_vectors(
    df: DataFrame, key: str | list[str], rank: int, penalty: float
) -> DataFrame:
    """Solve a ridge regression of ``residual`` on the other side's ``vector`` for each ``key``.

    The penalty is scaled by the key's row count.
    """
    upper = np.triu_indices(rank)

    @F.arrow_udf("array<float>")
    def solve(products: pa.Array, moments: pa.Array) -> pa.Array:
        matrices = np.zeros((len(products), rank, rank))
        triangles = products.flatten().to_numpy().reshape(len(products), -1)
        matrices[:, *upper] = matrices[:, *upper[::-1]] = triangles
        solutions = np.linalg.solve(
            matrices, moments.flatten().to_numpy().reshape(-1, rank, 1)
        )
        offsets = np.arange(0, solutions.size + 1, rank, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, solutions.astype(np.float32).ravel())

    ridge = max(penalty, MIN_PENALTY)
    products = (
        f"sum(double(vector[{i}]) * vector[{j}] + {ridge * (i == j)}D)"
        for i, j in zip(*upper)
    )
    moments = (f"sum(double(residual) * vector[{i}])" for i in range(rank))
    sums = (F.array(*map(F.expr, exprs)) for exprs in (products, moments))
    return df.groupBy(key).agg(solve(*sums).alias("vector"))
