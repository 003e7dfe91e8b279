"""Temperature-based sampling of data sources.

A source's weight is its token share raised to an exponent: 1 keeps the natural distribution and 0
makes it uniform. The exponent is found by bisection, and the weights are converted to token budgets.

A budget is consumed in epochs. The source's documents are hashed into blocks, and each epoch reads
the blocks in a new seeded order; the last epoch stops when the budget is exhausted. Only aggregated
totals are sorted to find that cutoff, so a source of any size is sampled with a per-row comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.texts import WORD_PATTERN, row_struct, text_or_empty
from starcast.operators.joins import lookup_join
from starcast.storage import materialize

BISECTION_STEPS = 50
# Read order within an epoch, coarse to fine. ``shelf`` is one of 4096 buckets of permuted blocks.
SORT_KEYS = ("shelf", "block_order", "draw")


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    Attributes:
        target_entropy: minimum entropy of the weights, as a fraction of the uniform entropy.
        gap_share: fraction of the gap between the natural and uniform entropy to close. Used only
            when ``target_entropy`` is not set.
        max_epochs: maximum number of passes over a source. Takes precedence over either target.
        budget_share: total token budget, as a multiple of the corpus token count.
        block_tokens: mean number of tokens per block.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget_share: float = 1.0
    block_tokens: int = 1 << 18
    seed: int = 42
    gap_share: float = 0.75

    def __post_init__(self) -> None:
        if not (0 <= (self.target_entropy or 0) <= 1 and 0 <= self.gap_share <= 1):
            raise ValueError("target_entropy and gap_share must be in [0, 1]")
        if self.block_tokens < 1:
            raise ValueError("block_tokens must be at least 1")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs")


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, settings: MixSettings
) -> float:
    """Return the exponent closest to 1 that satisfies ``settings``, given a source size histogram."""
    if len(sizes) < 2:
        return 1.0
    shares = sizes / (sizes @ n_sources)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ n_sources)

    def normalized_entropy(exponent: float) -> float:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy / math.log(n_sources.sum())

    def meets_entropy_target(exponent: float) -> bool:
        if settings.target_entropy is not None:
            return normalized_entropy(exponent) >= settings.target_entropy
        return normalized_entropy(exponent) - normalized_entropy(
            1
        ) >= settings.gap_share * (1 - normalized_entropy(1))

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            settings.budget_share * (compute_weights(exponent) / shares).max()
            <= settings.max_epochs
        )

    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(is_within_max_epochs, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Return the value closest to ``end`` satisfying ``predicate``, assumed true at ``start``."""
    if predicate(end):
        return end
    for _ in range(BISECTION_STEPS):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start


def compute_source_budgets(
    token_counts: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute each source's ``weight`` and token ``budget`` from ``source_key`` and ``n_tokens``.

    Only the distinct source sizes are collected to the driver: at most sqrt(2N) for N tokens.
    """
    totals = token_counts.groupBy("source_key").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    totals = materialize(totals.filter("source_tokens > 0"))
    histogram = sorted(totals.groupBy("source_tokens").count().collect())
    sizes, n_sources = np.array(histogram, float).reshape(-1, 2).T
    exponent = choose_exponent(sizes, n_sources, settings)
    weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ n_sources or 1)
    budget = F.round(weight * float(settings.budget_share * (sizes @ n_sources))).cast(
        "long"
    )
    return totals.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.least(
                budget, F.floor(F.col("source_tokens") * settings.max_epochs)
            ),
            "n_blocks": F.ceil(F.col("source_tokens") / settings.block_tokens),
        }
    )


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    keep: Sequence[str | Column] = ("doc_id", "source"),
) -> DataFrame:
    """Return one row per document and ``epoch`` it is sampled in. ``n_tokens`` is its word count.

    Each row has the ``keep`` columns, its ``block``, the ``block_order`` within the epoch, and its
    source's ``weight``, ``budget`` and ``exponent``. A source exceeds its budget by less than one
    document. Texts are never truncated. A null source is treated as a regular source; rows without
    words consume no budget and are dropped. Rows with the same ``doc_id`` and text are kept or
    dropped together. Empty input returns no rows.
    """
    rows = docs.select(
        F.struct(*keep).alias("carried"),
        F.expr("coalesce('=' || string(source), '') AS source_key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_tokens"),
        F.xxhash64(F.lit(settings.seed), "doc_id", text_or_empty()).alias("draw"),
        text_or_empty().rlike(WORD_PATTERN).alias("has_words"),
    ).filter("has_words")
    token_counts = materialize(rows.select("source_key", "n_tokens", "draw"))
    plan = _with_budget_cutoffs(
        token_counts, compute_source_budgets(token_counts, settings), settings.seed
    )
    epoch_rows = lookup_join(rows, plan, "source_key", "inner").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    cutoff = F.struct(
        *(F.col(f"cut_{sort_key}").alias(sort_key) for sort_key in SORT_KEYS)
    )
    return (
        _assign_blocks(epoch_rows, "epoch", settings.seed)
        .filter(
            (F.col("epoch") < F.col("last_epoch")) | (F.struct(*SORT_KEYS) <= cutoff)
        )
        .select(
            "carried.*",
            "n_tokens",
            "epoch",
            "block",
            "block_order",
            "weight",
            "budget",
            "exponent",
        )
    )


def resample_sources(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, once per epoch they are sampled in.

    As in ``mix_sources``, texts are not truncated, a null source is a regular source, rows without
    words are dropped, and rows with the same id and text are kept or dropped together. Empty input
    returns no rows.
    """
    return mix_sources(docs, settings, [row_struct()]).select("row.*")


def _assign_blocks(df: DataFrame, epoch_col: str, seed: int) -> DataFrame:
    """Add each row's block and that block's sort keys in the permutation for the given epoch."""
    return (
        df.withColumn("block", F.pmod("draw", "n_blocks"))
        .withColumn(
            "block_order", F.xxhash64(F.lit(seed), "source_key", epoch_col, "block")
        )
        .withColumn("shelf", F.shiftright("block_order", 52))
    )


def _with_budget_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find where each budget is exhausted, narrowing from bucket to block to document."""
    plan = materialize(
        budgets.filter("budget > 0")
        .withColumn("last_epoch", F.expr("int((budget - 1) div source_tokens)"))
        .withColumn("unspent", F.expr("budget - last_epoch * source_tokens"))
    )
    for depth, sort_key in enumerate(SORT_KEYS):
        rows = _assign_blocks(
            lookup_join(token_counts, plan, "source_key", "inner"), "last_epoch", seed
        )
        for coarser_key in SORT_KEYS[:depth]:
            rows = rows.filter(f"{coarser_key} = cut_{coarser_key}")
        running_total = F.sum("tokens").over(
            Window.partitionBy("source_key").orderBy(sort_key)
        )
        plan = materialize(
            rows.groupBy(*plan.columns, sort_key)
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("unspent", F.col("unspent") - running_total + F.col("tokens"))
            .filter("unspent BETWEEN 1 AND tokens")
            .select(*plan.columns, F.col(sort_key).alias(f"cut_{sort_key}"))
        )
    return plan
