"""Hyperparameter tuning, feature ablation and permutation importance, based on validation error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.models.forest import (
    Blocks,
    compute_learning_curve,
    compute_permutation_errors,
)
from starcast.models.rating_model import RatingModel, TrainingSet, build_labelled_blocks
from starcast.models.trees import BoostingSettings
from starcast.operators.feature_statistics import fill_missing_features
from starcast.operators.features import FEATURES, FEATURES_BY_SOURCE, FeatureTables
from starcast.session import SharedResultCache, map_concurrently, create_small_df

# Validation error plateaus long before the last round, so comparisons use fewer boosting rounds.
COMPARISON_SETTINGS = BoostingSettings(rounds=128, depth=6, learning_rate=0.06)


def rmse(model: RatingModel, blocks: Blocks) -> float | None:
    """Return the model's final-round RMSE on ``blocks``, or None if they are empty."""
    if blocks.n_rows == 0:
        return None
    return max(compute_learning_curve(model.forest, blocks).collect()).rmse


def tune_hyperparameters(
    training_set: TrainingSet,
    validation_pairs: DataFrame,
    depths: Sequence[int],
    rate_percents: Sequence[int],
    settings: BoostingSettings = COMPARISON_SETTINGS,
) -> DataFrame:
    """Grid search depth and learning rate, report training and validation RMSE, and flag the best."""
    validation_blocks = build_labelled_blocks(
        validation_pairs, training_set.tables, training_set.scaler
    )
    grid = list(product(sorted(depths), sorted(rate_percents)))
    cache = SharedResultCache()

    def run_trial(params: tuple[int, int]) -> tuple[float | None, float | None]:
        trial_settings = replace(
            settings, depth=params[0], learning_rate=params[1] / 100
        )
        model = training_set.fit(trial_settings, shared=cache)
        return rmse(model, training_set.blocks), rmse(model, validation_blocks)

    errors = dict(
        zip(grid, map_concurrently(validation_pairs.sparkSession, run_trial, grid))
    )
    best_params = (
        min(grid, key=lambda params: errors[params][1])
        if validation_blocks.n_rows
        else None
    )
    counts = (settings.rounds, training_set.blocks.n_rows, validation_blocks.n_rows)
    return create_small_df(
        validation_pairs.sparkSession,
        [(*params, *counts, *errors[params], params == best_params) for params in grid],
        "tree_depth int, rate_percent int, n_rounds int, n_train bigint, n_labelled bigint, "
        "train_rmse double, validation_rmse double, is_best boolean",
    )


def ablate_sources(
    training_set: TrainingSet,
    validation_pairs: DataFrame,
    settings: BoostingSettings = COMPARISON_SETTINGS,
) -> DataFrame:
    """Report validation RMSE with all features, and how it changes when each source is excluded."""
    validation_blocks = build_labelled_blocks(
        validation_pairs, training_set.tables, training_set.scaler
    )
    ablations = {"none": (), **FEATURES_BY_SOURCE}
    cache = SharedResultCache()
    full_model = training_set.fit(settings, shared=cache)

    def evaluate_ablation(excluded: tuple[str, ...]) -> float | None:
        model = (
            training_set.fit(settings, excluded, shared=cache, unrestricted=full_model)
            if excluded
            else full_model
        )
        return rmse(model, validation_blocks)

    errors = map_concurrently(
        validation_pairs.sparkSession, evaluate_ablation, ablations.values()
    )
    rows = [
        (
            source,
            len(FEATURES) - len(excluded),
            validation_blocks.n_rows,
            error,
            errors[0],
        )
        for (source, excluded), error in zip(ablations.items(), errors)
    ]
    schema = "left_out string, n_features int, n_labelled bigint, rmse double, full_rmse double"
    report = create_small_df(validation_pairs.sparkSession, rows, schema)
    return report.withColumn("rmse_change", F.expr("rmse - full_rmse")).drop(
        "full_rmse"
    )


def compute_permutation_importance(
    model: RatingModel, tables: FeatureTables, validation_pairs: DataFrame
) -> DataFrame:
    """Rank features by the increase in validation RMSE when their values are permuted."""
    validation_blocks = build_labelled_blocks(validation_pairs, tables, model.scaler)
    errors = compute_permutation_errors(
        model.forest, validation_blocks, model.settings.seed
    )
    n_rows = validation_blocks.n_rows
    importances = fill_missing_features(errors, on="feature_index").selectExpr(
        "feature",
        f"{n_rows}L AS n_labelled",
        f"sqrt(try_divide(squared, {n_rows})) AS base_rmse",
        f"sqrt(try_divide(squared + growth, {n_rows})) - base_rmse AS rmse_increase",
    )
    window = Window.orderBy(F.desc("rmse_increase"), "feature")
    return importances.withColumn("importance_rank", F.row_number().over(window))
