"""User and business rating offsets (bias terms), fitted by ridge regression.

Given the business offsets, each user's optimal offset is a shrunken mean. Substituting it leaves
one linear system in the business offsets, which is solved by the single-reduction variant of
preconditioned conjugate gradients (Chronopoulos and Gear, 1989). Each iteration joins one value per
business to its ratings and aggregates one back; only three scalars are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.weights import DEFAULT_RATING
from starcast.models.id_codes import IdCodes
from starcast.models.resident import PartitionedRatings, resident
from starcast.operators.joins import lookup_join
from starcast.operators.ratings import filter_labelled
from starcast.schema import PAIR_KEY
from starcast.storage import materialize, materialize_with_metrics

OFFSET_PENALTY = 5.0


@dataclass(frozen=True)
class Offsets:
    """The global mean rating, with ``user_offset`` and ``business_offset`` tables keyed by id."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame, column: str = "prediction") -> DataFrame:
        """Predict each pair as the mean plus both offsets. Ids without ratings have offset 0."""
        joined = lookup_join(
            lookup_join(pairs, self.users, "user_id"), self.businesses, "business_id"
        )
        total_offset = F.expr("coalesce(user_offset, 0) + coalesce(business_offset, 0)")
        return joined.select(*pairs.columns, (self.mean + total_offset).alias(column))

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Replace ``stars`` with ``residual``, the rating minus its prediction."""
        other_columns = (name for name in ratings.columns if name != "stars")
        return self.predict(ratings).selectExpr(
            *other_columns, "stars - prediction AS residual"
        )


def fit_offsets(
    ratings: DataFrame,
    penalty: float = OFFSET_PENALTY,
    tolerance: float = 0.0008,
    codes: IdCodes | None = None,
) -> Offsets:
    """Minimise the squared error plus ``penalty`` times the squared offsets.

    Iterate until every prediction is provably within ``tolerance`` of the exact solution's.
    Models fitted on the same ratings can share ``codes``.
    """
    codes = codes or IdCodes.of(ratings)
    encoded = solve_offsets(
        codes.encode(ratings.select(*PAIR_KEY, "stars")), codes, penalty, tolerance
    )
    return Offsets(
        encoded.mean, *map(codes.decode, (encoded.users, encoded.businesses), PAIR_KEY)
    )


def solve_offsets(
    ratings: DataFrame, codes: IdCodes, penalty: float, tolerance: float
) -> Offsets:
    """Fit offsets like ``fit_offsets``, for ratings whose ids are already encoded by ``codes``."""
    totals, metrics = materialize_with_metrics(
        filter_labelled(ratings)
        .groupBy(*PAIR_KEY)
        .agg(F.expr("count(*) AS n"), F.expr("sum(stars) AS total")),
        mean=f"coalesce(sum(total) / sum(n), {DEFAULT_RATING})",
    )
    centered_total = (F.col("total") - metrics["mean"] * F.col("n")).alias("excess")
    user_offset = F.expr(
        f"sum(excess - n * business_offset) / (sum(n) + {penalty}D) user_offset"
    )
    with resident(
        totals.select(*PAIR_KEY, "n", centered_total), codes, "user_id"
    ) as partitioned:
        businesses = _solve(partitioned, penalty, tolerance)
        users = materialize(
            partitioned.beside(businesses).groupBy("user_id").agg(user_offset)
        )
    return Offsets(metrics["mean"], users, businesses)


def _solve(
    partitioned: PartitionedRatings, penalty: float, tolerance: float
) -> DataFrame:
    state = materialize(_build_initial_state(partitioned, penalty))
    previous_gamma = previous_alpha = None
    while True:
        # The system is diagonally dominant by ``margin``, so ``residual / margin`` bounds the error
        # of the business offsets. The error of the user offsets is no greater.
        state, metrics = materialize_with_metrics(
            _with_matvec_product(state, partitioned, penalty),
            error="coalesce(2 * max(abs(residual) / margin), 0)",
            fit="sum(residual * probe)",
            curvature="sum(response * probe)",
        )
        if not metrics["error"] > tolerance:
            return state.select("business_id", "business_offset")
        gamma = metrics["fit"]
        curvature = metrics["curvature"]
        beta = gamma / previous_gamma if previous_gamma else 0.0
        alpha = (
            gamma / (curvature - beta * gamma / previous_alpha)
            if previous_gamma
            else gamma / curvature
        )
        direction = F.col("probe") + beta * F.col("direction")
        direction_matvec = F.col("response") + beta * F.col("effect")
        state = state.withColumns(
            {
                "direction": direction,
                "effect": direction_matvec,
                "business_offset": F.col("business_offset") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_matvec,
            }
        ).drop("probe", "response")
        previous_gamma, previous_alpha = gamma, alpha


def _with_user_sums(
    partitioned: PartitionedRatings, df: DataFrame, expr: str, penalty: float
) -> DataFrame:
    """Add ``user_sum`` (per-user sum of ``expr``) and ``user_weight`` (rating count + penalty)."""
    sum_exprs = {"user_sum": expr, "user_n": "n"}
    summed = partitioned.per_key(
        df, lambda subset, with_sums: with_sums(subset, sum_exprs)
    )
    return summed.selectExpr("*", f"user_n + {penalty}D AS user_weight")


def _build_initial_state(partitioned: PartitionedRatings, penalty: float) -> DataFrame:
    return (
        _with_user_sums(partitioned, partitioned.rows, "excess", penalty)
        .groupBy("business_id")
        .agg(
            F.expr("sum(excess - n * user_sum / user_weight) AS residual"),
            F.expr(f"{penalty}D + sum(n) AS weight"),
            F.expr(f"{penalty}D + sum(n * (1 - n / user_weight)) AS diagonal"),
            F.expr(f"{penalty}D * (1 + sum(n / user_weight)) AS margin"),
        )
        .selectExpr("*", "0D AS business_offset", "0D AS direction", "0D AS effect")
    )


def _with_matvec_product(
    state: DataFrame, partitioned: PartitionedRatings, penalty: float
) -> DataFrame:
    """Add ``probe`` (the preconditioned residual) and ``response`` (the system matrix times it)."""
    state = state.selectExpr("*", "residual / diagonal AS probe")
    user_correction = (
        _with_user_sums(
            partitioned,
            partitioned.beside(state.select("business_id", "probe")),
            "n * probe",
            penalty,
        )
        .groupBy("business_id")
        .agg(F.expr("sum(n * (user_sum / user_weight)) AS taken"))
    )
    joined = state.join(user_correction, "business_id")
    return joined.selectExpr(*state.columns, "weight * probe - taken AS response")
