"""Test distributed gradient boosting on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from starcast.models import boosting, histograms
from starcast.models.boosting import train_forest
from starcast.models.forest import (
    compute_learning_curve,
    pack_blocks,
    compute_permutation_errors,
)
from starcast.models.histograms import BinRuns, Shard, sample_rows, compute_split_totals
from starcast.models.trees import BoostingSettings, compute_leaf_indices, quantize
from starcast.session import create_small_df
from tests import brute_force

FAST_SETTINGS = BoostingSettings(rounds=60, depth=4, learning_rate=0.1)


def sample(spark, n_rows: int, seed: int):
    """Generate regression data and return its DataFrame, feature vectors and labels.

    The label depends on feature 0, the product of features 1 and 2, and whether feature 3 is
    missing. Feature 4 is constant.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.random((n_rows, 6), np.float32)
    vectors[rng.random(n_rows) < 0.2, 3] = np.nan
    vectors[:, 4] = 1
    labels = (
        2 * vectors[:, 0] + 2 * vectors[:, 1] * vectors[:, 2] + np.isnan(vectors[:, 3])
    )
    labels = (labels + rng.normal(0, 0.3, n_rows)).astype(np.float32).astype(float)
    rows = zip(
        range(n_rows), np.where(np.isnan(vectors), None, vectors).tolist(), labels
    )
    schema = "seq bigint, vector array<float>, label double"
    return create_small_df(spark, rows, schema), vectors, labels


def compute_rmse(df, prediction) -> float:
    return df.select(F.sqrt(F.avg((F.col("label") - prediction) ** 2))).first()[0]


@pytest.fixture(scope="module")
def trained(spark):
    df, _, labels = sample(spark, 6000, seed=1)
    blocks = pack_blocks(df, len(labels), labels.mean())
    return df, blocks, train_forest(blocks, FAST_SETTINGS)


def test_pack_blocks_partitions_all_rows(trained):
    _, blocks, _ = trained
    sizes = blocks.packed.selectExpr(
        "spark_partition_id()", "length(labels) div 8"
    ).collect()
    assert len(sizes) == blocks.n_blocks == 8
    assert sum(size for _, size in sizes) == 6000


@pytest.mark.parametrize("rounds_per_pass", [1, BoostingSettings().rounds_per_pass])
def test_splits_and_leaves_are_optimal_for_sampled_rows(
    spark, monkeypatch, rounds_per_pass
):
    monkeypatch.setattr(boosting, "REFRESH_ROUNDS", 2 * rounds_per_pass)
    df, vectors, labels = sample(spark, 2100, seed=2)
    blocks = pack_blocks(df, len(labels), labels.mean())
    settings = replace(
        FAST_SETTINGS,
        rounds=7 * rounds_per_pass + 1,
        depth=3,
        l2=3.0,
        rounds_per_pass=rounds_per_pass,
    )
    forest = train_forest(blocks, settings)
    candidates = list(
        np.ndenumerate(boosting.quantile_thresholds(blocks, settings.n_thresholds))
    )
    row_hashes = df.selectExpr("xxhash64(seq)").toArrow()[0].to_numpy().view(np.uint64)
    residuals = [labels - labels.mean()]
    starts = boosting.schedule_tree_starts(settings)

    def compute_totals(sampled_rows, targets, features, thresholds):
        leaf_indices = brute_force.tree_leaves(
            vectors[sampled_rows], features, np.float32(thresholds)
        )
        return (
            np.bincount(leaf_indices, targets[sampled_rows], 8),
            np.bincount(leaf_indices, minlength=8) + 3,
        )

    def compute_gain(*args):
        sums, sizes = compute_totals(*args)
        return (sums**2 / sizes).sum()

    for tree, (features, thresholds) in enumerate(
        zip(forest.features, forest.thresholds)
    ):
        sampled_rows = sample_rows(row_hashes, tree, settings)
        assert len(sampled_rows) / len(labels) == pytest.approx(0.8, abs=0.04)
        for level in range(3):
            n_finished = sum(start + 3 < starts[tree] + level for start in starts)
            assert tree - n_finished < (4 - level) * rounds_per_pass
            stale_residuals = residuals[n_finished]
            best_gain = max(
                compute_gain(
                    sampled_rows,
                    stale_residuals,
                    [*features[:level], feature],
                    [*thresholds[:level], threshold],
                )
                for (feature, _), threshold in candidates
            )
            actual_gain = compute_gain(
                sampled_rows,
                stale_residuals,
                features[: level + 1],
                thresholds[: level + 1],
            )
            assert actual_gain == pytest.approx(best_gain, rel=1e-9)
        sums, sizes = compute_totals(
            sampled_rows, residuals[tree], features, thresholds
        )
        assert forest.leaves[tree] == pytest.approx(0.1 * sums / sizes, abs=1e-9)
        leaf_indices = brute_force.tree_leaves(vectors, features, thresholds)
        residuals.append(residuals[tree] - forest.leaves[tree][leaf_indices])
    predictions = df.select(forest.predict(F.col("vector"))).toPandas().iloc[:, 0]
    assert predictions.to_numpy() == pytest.approx(labels - residuals[-1])


def test_thresholds_are_quantiles_of_all_rows(spark, trained):
    vectors = sample(spark, 6000, seed=1)[1]
    thresholds = boosting.quantile_thresholds(trained[1], 10)
    assert thresholds[0] == pytest.approx(
        np.quantile(vectors[:, 0], np.arange(10) / 10), abs=1e-3
    )
    assert thresholds[3, 0] == -np.inf and set(thresholds[4]) == {np.inf}


def test_model_is_independent_of_shard_count(trained):
    df, blocks, _ = trained
    settings = replace(FAST_SETTINGS, rounds=3, depth=2, rounds_per_pass=2)
    baseline, *forests = (
        train_forest(
            pack_blocks(df, 6000, blocks.mean_label, n), settings, shard_rows=6000 // n
        )
        for n in (1, 8, 200)
    )
    for forest in forests:
        for name in ("features", "thresholds", "leaves"):
            assert np.array_equal(getattr(baseline, name), getattr(forest, name))


def make_pair_feature_bins(n_rows: int) -> np.ndarray:
    """Generate bins for three user features and three business features, sorted by user."""
    rng = np.random.default_rng(5)
    user_bins, business_bins = rng.integers(
        32, size=(2, 3, n_rows // 20), dtype=np.uint8
    )
    user_ids, business_ids = rng.integers(n_rows // 20, size=(2, n_rows))
    business_ids[::3] = 0
    return np.vstack([user_bins[:, np.sort(user_ids)], business_bins[:, business_ids]])


@pytest.mark.parametrize("subsample", [0.8, 1.0])
def test_run_length_histograms_match_per_row_histograms(subsample):
    rng = np.random.default_rng(6)
    bins = make_pair_feature_bins(80_000)
    row_hashes = rng.integers(2**64, size=80_000, dtype=np.uint64)
    shard = Shard(0, bins, quantize(rng.normal(size=80_000)), row_hashes)
    runs = BinRuns(shard, [0, 1, 2])
    settings = replace(FAST_SETTINGS, subsample=subsample)
    features = np.array([3, 0, *[4, 3, 5] * 4])
    sampled_rows = sample_rows(row_hashes, 0, settings)
    split_bins = rng.integers(31, size=len(features), dtype=np.uint8)
    for level in range(len(features) + 1):
        splits = features[:level], split_bins[:level]
        nodes, node_indices = np.unique(
            compute_leaf_indices(bins, *splits)[sampled_rows], return_inverse=True
        )
        expected = np.zeros((3, len(nodes), 32), complex)
        for feature in range(3):
            np.add.at(
                expected[feature],
                (node_indices, bins[feature, sampled_rows]),
                shard.residuals[sampled_rows] + 1j,
            )
        actual = compute_split_totals(shard, 0, {0: splits}, settings, runs)
        assert np.array_equal(actual.keys, nodes) and np.array_equal(
            actual.values, expected
        )
    run_totals = histograms._run_tallies(
        shard, runs, features[:3], split_bins[:3], lambda hashes: hashes > 0
    )
    assert sum(len(run) for run, *_ in run_totals) < 80_000 / 4


@pytest.mark.parametrize("shard_rows", [4000, 500])
def test_model_is_independent_of_feature_grouping(spark, shard_rows):
    vectors = make_pair_feature_bins(4000).astype(float)
    labels = (vectors[0] * vectors[3] + vectors[4]) / 256
    # The last feature duplicates the first to force ties between splits in different groups.
    rows = zip(range(4000), np.vstack([vectors, vectors[:1]]).T.tolist(), labels)
    rows = create_small_df(spark, rows, "seq bigint, vector array<float>, label double")
    args = (
        pack_blocks(rows, 4000, labels.mean()),
        replace(FAST_SETTINGS, rounds=4),
        [0, 2, 3, 4, 5, 6],
    )
    ungrouped = train_forest(*args)
    grouped = train_forest(*args, shard_rows, groups=[[0, 1, 2], [3, 4, 5]])
    for name in ("features", "thresholds", "leaves"):
        assert np.array_equal(getattr(grouped, name), getattr(ungrouped, name))


def test_held_out_rmse_is_comparable_to_spark_ml(spark, trained):
    train_df, _, forest = trained
    test_df = sample(spark, 3000, seed=3)[0]
    imputed_features = array_to_vector(
        F.expr("transform(vector, x -> coalesce(x, -1))")
    )
    gbt = GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.15, seed=1)
    gbt = gbt.fit(train_df.withColumn("features", imputed_features))
    baseline_rmse = compute_rmse(
        gbt.transform(test_df.withColumn("features", imputed_features)),
        F.col("prediction"),
    )
    assert compute_rmse(test_df, forest.predict(F.col("vector"))) < min(
        0.34, 1.02 * baseline_rmse
    )


def test_model_is_independent_of_input_partitioning(trained):
    df, blocks, forest = trained
    retrained = train_forest(
        pack_blocks(df.repartition(3), blocks.n_rows, blocks.mean_label), FAST_SETTINGS
    )
    assert np.array_equal(retrained.features, forest.features)
    assert retrained.leaves == pytest.approx(forest.leaves, abs=1e-9)
    reseeded = train_forest(blocks, replace(FAST_SETTINGS, seed=7))
    assert not np.array_equal(reseeded.thresholds, forest.thresholds)


def test_learning_curve_ends_at_final_model_rmse(trained):
    df, blocks, forest = trained
    curve = sorted(compute_learning_curve(forest, blocks).collect())
    assert [row.iter for row in curve] == list(range(FAST_SETTINGS.rounds))
    assert curve[-1].rmse == pytest.approx(
        compute_rmse(df, forest.predict(F.col("vector"))), rel=1e-12
    )


def test_excluded_features_are_not_used_in_splits(trained):
    assert set(
        train_forest(trained[1], FAST_SETTINGS, usable=[2, 5]).features.flat
    ) <= {2, 5}


def test_permutation_importance_identifies_informative_features(trained):
    _, blocks, forest = trained
    importances = [
        row.growth
        for row in sorted(compute_permutation_errors(forest, blocks, 0).collect())
    ]
    assert min(importances[:4]) > 20 * abs(importances[5]) and importances[4] == 0


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_tiny_inputs_give_finite_predictions(spark, n_rows):
    df = sample(spark, 3, seed=4)[0]
    forest = train_forest(
        pack_blocks(df.limit(n_rows), n_rows, 3.0), replace(FAST_SETTINGS, l2=0.0)
    )
    assert np.isfinite(compute_rmse(df, forest.predict(F.col("vector"))))


@pytest.mark.parametrize(
    "wrong", [{"rounds": 0}, {"depth": 17}, {"subsample": 0}, {"l2": -1}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        BoostingSettings(**wrong)
