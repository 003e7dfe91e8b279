"""A masked autoencoder over each user's ratings, trained with joins and aggregations.

The encoder sums the vectors of the businesses that a user rated, weighted by the rating residuals,
and applies tanh. The decoder predicts a residual as the dot product of that latent code with the
business's vector. Each epoch masks a random half of the ratings from the encoder and learns to
reconstruct them, so the network cannot simply copy its input.

The weights are a table with one row per business and are never collected or explicitly broadcast.
Ratings are partitioned by user once, and each epoch runs its forward and backward pass on those
partitions. Sums per business or per very active user are partially aggregated before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.embeddings import Embeddings, Residuals
from starcast.models.id_codes import IdCodes
from starcast.models.resident import PartitionedRatings, WithSums, resident
from starcast.storage import materialize

# Prevents tanh saturation for active users and shrinks the latent codes of users with few ratings.
CODE_DIVISOR_SQL = "sqrt(n_rated + 5)"
CODE_SQL = f"tanh(signal# / {CODE_DIVISOR_SQL})"
# Added to the gradient's RMS before normalising, so that steps shrink near an optimum.
STEP_DAMPING = 0.3
INIT_SCALE = 0.1


@dataclass(frozen=True)
class AutoencoderSettings:
    """Hyperparameters: embedding size, L2 penalty, and the initial learning rate and its decay."""

    size: int = 8
    epochs: int = 8
    penalty: float = 6.0
    step: float = 0.15
    decay: float = 0.85
    seed: int = 42

    def each(self, template: str) -> list[str]:
        """Expand ``template`` to one SQL expression per hidden unit, replacing ``#`` with its index."""
        return [template.replace("#", str(unit)) for unit in range(self.size)]

    def masks(self) -> list[str]:
        """Return one SQL expression per epoch that hashes a rating's ids to decide if it is masked."""
        mask_template = "xxhash64(user_id, business_id, '{}-{}') < 0"
        return [
            f"{mask_template.format(self.seed, epoch)} AS mask{epoch}"
            for epoch in range(self.epochs)
        ]


DEFAULT_AUTOENCODER = AutoencoderSettings()


def fit_autoencoder(
    ratings: DataFrame,
    settings: AutoencoderSettings = DEFAULT_AUTOENCODER,
    residuals: Residuals | None = None,
) -> Embeddings:
    """Learn business weight vectors and user latent codes from the current rating matrix.

    Models trained on the same ratings can share ``residuals`` that include ``settings.masks()``.
    """
    residuals = residuals or Residuals.of(
        ratings, IdCodes.of(ratings), *settings.masks()
    )
    id_codes = residuals.codes
    init_template = (
        f"{INIT_SCALE}D * hash(business_id, #, {settings.seed}) / {2**31} AS w#"
    )
    weights = id_codes.tables["business_id"].selectExpr(
        "code", *settings.each(init_template)
    )
    weights = materialize(weights.withColumnRenamed("code", "business_id"))

    def build_vector_expr(template: str) -> str:
        return f"array({', '.join(settings.each(f'float({template})'))}) AS vector"

    with resident(residuals.rows, id_codes, "user_id") as ratings_by_user:
        for epoch in range(settings.epochs):
            weights = materialize(
                _apply_gradient_step(ratings_by_user, weights, epoch, settings)
            )
        cells = ratings_by_user.beside(weights).selectExpr("*", "residual AS input")
        signals = ratings_by_user.sums(cells, _build_signal_terms(settings))
        user_vectors = materialize(
            signals.selectExpr("user_id", build_vector_expr(CODE_SQL))
        )
    business_vectors = weights.selectExpr("business_id", build_vector_expr("w#"))
    return Embeddings.combine(
        residuals.offsets, user_vectors, business_vectors
    ).decoded(id_codes)


def _build_signal_terms(settings: AutoencoderSettings) -> dict[str, str]:
    """Return the SQL expressions summed per user to compute the latent code, keyed by alias."""
    return {"n_rated": "1"} | dict(
        zip(settings.each("signal#"), settings.each("input * w#"))
    )


def _compute_gradient_terms(
    cells: DataFrame, with_sums: WithSums, settings: AutoencoderSettings
) -> DataFrame:
    """Compute each rating's contribution to the gradient of its business's weights."""
    per_unit = settings.each
    # Scale the visible and masked halves by 2 so that each represents all of the user's ratings.
    input_df = cells.selectExpr("*", "if(hidden, 0, 2 * residual) AS input")
    error_expr = (
        f"if(hidden, 2 * ({' + '.join(per_unit('h# * w#'))} - residual), 0) AS error"
    )
    encoded_df = with_sums(input_df, _build_signal_terms(settings)).selectExpr(
        "*", *per_unit(f"{CODE_SQL} AS h#")
    )
    backprop_terms = dict(
        zip(per_unit("blame#"), per_unit("error * w# * (1 - h# * h#)"))
    )
    # The decoder and encoder have tied weights, so the gradient has one term for each.
    gradient_exprs = per_unit(
        f"error * h# + input * (blame# / {CODE_DIVISOR_SQL}) AS slope#"
    )
    return with_sums(encoded_df.selectExpr("*", error_expr), backprop_terms).selectExpr(
        "business_id", *gradient_exprs
    )


def _apply_gradient_step(
    ratings_by_user: PartitionedRatings,
    weights: DataFrame,
    epoch: int,
    settings: AutoencoderSettings,
) -> DataFrame:
    """Apply one gradient descent step on the L2-regularised reconstruction error."""
    per_unit = settings.each
    masked_df = ratings_by_user.beside(weights).selectExpr(
        "*", f"mask{epoch} AS hidden"
    )
    gradient_terms = ratings_by_user.per_key(
        masked_df, partial(_compute_gradient_terms, settings=settings)
    )
    gradients = (
        gradient_terms.groupBy("business_id")
        .agg(*map(F.expr, per_unit("sum(slope#) AS slope#")))
        .join(weights, "business_id")
        .selectExpr("*", *per_unit(f"slope# + {settings.penalty}D * w# AS g#"))
    )
    norm_expr = (
        f"sqrt(({' + '.join(per_unit('g# * g#'))}) / {settings.size}) + {STEP_DAMPING}D"
    )
    learning_rate = settings.step * settings.decay**epoch
    return gradients.selectExpr(
        "*", f"{learning_rate}D / ({norm_expr}) AS rate"
    ).selectExpr("business_id", *per_unit("w# - rate * g# AS w#"))
