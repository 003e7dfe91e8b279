"""Formulas for neighbour similarity weights and prediction blending."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The maximum star rating, the cold-start fallback rating, and the weight of collaborative
# filtering in the blend.
MAX_STARS = 5.0
DEFAULT_RATING = 3.0
BLEND_WEIGHT = 0.06

# Sums of whole and half stars are exact. For other decimals, a relative difference between two
# sums within this tolerance is treated as floating-point error.
RELATIVE_TOLERANCE = 1e-13
# Values that are equal when rounded to this many decimal places tie in a ranking.
RANK_DECIMALS = 9


def _centred_product_sum(
    n: Column, sum_xy: Column, sum_x: Column, sum_y: Column
) -> Column:
    uncentred = n * sum_xy
    centred = uncentred - sum_x * sum_y
    return F.when(
        F.abs(centred) > RELATIVE_TOLERANCE * F.abs(uncentred), centred
    ).otherwise(0.0)


def pearson(
    n: Column, x: Column, y: Column, xx: Column, yy: Column, xy: Column
) -> Column:
    """Compute Pearson correlation from a count and five sums; 0 if either variable is constant."""
    norm = F.sqrt(_centred_product_sum(n, xx, x, x) * _centred_product_sum(n, yy, y, y))
    correlation = F.coalesce(
        F.try_divide(_centred_product_sum(n, xy, x, y), norm), F.lit(0.0)
    )
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))


def mean_similarity_weight(mean_a: Column, mean_b: Column) -> Column:
    """Return the similarity of two mean ratings: 1 if equal, minus 0.2 per star of difference."""
    return (MAX_STARS - F.abs(mean_a - mean_b)) / MAX_STARS


def rank_key(value: Column, decimals: int = RANK_DECIMALS) -> Column:
    """Quantize ``value`` to a fixed-point integer so floating-point error cannot break ties."""
    return F.floor(value * 10.0**decimals + 0.5)


def blend(
    cf_prediction: Column, model_prediction: Column, alpha: float = BLEND_WEIGHT
) -> Column:
    """Return the weighted mean of two predictions, without rounding or clipping."""
    return alpha * cf_prediction + (1 - alpha) * model_prediction
