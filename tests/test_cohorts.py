"""Test that trees with the same splits share computation but aggregate their own row samples."""

from unittest.mock import Mock

import numpy as np
import pytest

from starcast.models import histograms
from starcast.models.histograms import BranchEncoder, BinRuns, Shard, sample_rows
from starcast.models.trees import (
    BoostingSettings,
    predict_forest,
    compute_leaf_indices,
    quantize,
)
from tests.test_boosting import make_pair_feature_bins

SETTINGS = BoostingSettings(depth=5)


@pytest.fixture(scope="module")
def shard():
    rng, n_rows = np.random.default_rng(7), 70_000
    bins = np.vstack(
        [
            make_pair_feature_bins(n_rows),
            rng.integers(32, size=(9, n_rows), dtype=np.uint8),
        ]
    )
    row_hashes = rng.integers(2**64, size=n_rows, dtype=np.uint64)
    return Shard(0, bins, quantize(rng.normal(size=n_rows)), row_hashes)


def make_shuffled_trees(features: list[int], tree_ids: range) -> dict:
    """Build trees that split ``features`` at the middle bin, in a random order per tree."""
    features, split_bins = np.array(features, np.int32), np.full(
        len(features), 15, np.uint8
    )
    return {
        tree: (np.random.default_rng(tree).permutation(features), split_bins)
        for tree in tree_ids
    }


@pytest.mark.parametrize(
    "features", [[], [0, 3, 3], [1, *range(3, 10)], [0, *range(3, 15)]]
)
def test_rows_are_assigned_to_nodes_once_per_cohort(shard, features, monkeypatch):
    active_trees = make_shuffled_trees(features, range(4)) | make_shuffled_trees(
        [*features, 2], range(4, 5)
    )
    cohort, other_cohort = histograms.group_trees_into_cohorts(active_trees)
    assert (cohort, other_cohort) == ([0, 1, 2, 3], [4])
    monkeypatch.setattr(histograms, "_run_tallies", Mock(wraps=histograms._run_tallies))
    actual = histograms.compute_cohort_totals(
        shard, cohort, active_trees, SETTINGS, BinRuns(shard, [0, 1, 2])
    )
    assert histograms._run_tallies.call_count == 1
    for tree in cohort:
        sampled = shard.take(sample_rows(shard.draws, tree, SETTINGS))
        nodes, node_indices = np.unique(
            compute_leaf_indices(sampled.bins, *active_trees[tree]), return_inverse=True
        )
        expected = np.zeros((3, len(nodes), 32), complex)
        for feature in range(3):
            np.add.at(
                expected[feature],
                (node_indices, sampled.bins[feature]),
                sampled.residuals + 1j,
            )
        assert np.array_equal(actual[tree].keys, nodes)
        assert np.array_equal(actual[tree].values, expected)


@pytest.mark.parametrize("subsample", [0.3, 0.8, 1.0])
@pytest.mark.parametrize("outside", [[], [3, 4], [*range(3, 10)], [*range(3, 15)]])
def test_rows_are_aggregated_once_per_family(shard, outside, subsample, monkeypatch):
    active_trees = make_shuffled_trees(outside, range(3))
    settings = BoostingSettings(subsample=subsample)
    active_trees |= make_shuffled_trees([*outside, 0], range(3, 5))
    active_trees |= make_shuffled_trees([*outside, 1, 2], range(5, 6))
    (family,) = histograms.group_trees_into_families(active_trees, [0, 1, 2])
    monkeypatch.setattr(histograms, "_run_tallies", Mock(wraps=histograms._run_tallies))
    actual = histograms.compute_cohort_totals(
        shard, family, active_trees, settings, BinRuns(shard, [0, 1, 2])
    )
    assert histograms._run_tallies.call_count == 1
    for tree, splits in active_trees.items():
        sampled = shard.take(sample_rows(shard.draws, tree, settings))
        nodes, node_indices = np.unique(
            compute_leaf_indices(sampled.bins, *splits), return_inverse=True
        )
        expected = np.zeros((3, len(nodes), 32), complex)
        for feature in range(3):
            np.add.at(
                expected[feature],
                (node_indices, sampled.bins[feature]),
                sampled.residuals + 1j,
            )
        assert np.array_equal(actual[tree].keys, nodes)
        assert np.array_equal(actual[tree].values, expected)


def test_families_have_bounded_size_and_share_splits_outside_feature_group():
    active_trees = make_shuffled_trees([0, 3], range(30)) | make_shuffled_trees(
        [0, 4], range(30, 32)
    )
    assert histograms.group_trees_into_families(active_trees, [0, 1, 2]) == [
        (*range(24),),
        (*range(24, 30),),
        (30, 31),
    ]


def test_interleaved_cohort_leaves_match_sequential_boosting(shard):
    trees = make_shuffled_trees([0, 1, 3, 3, 4], range(0, 6, 2))
    trees = dict(
        sorted((trees | make_shuffled_trees([0, 2, 5, 6, 7], range(1, 6, 2))).items())
    )
    totals, residuals = (
        dict(histograms.compute_leaf_totals(shard, trees, SETTINGS)),
        shard.residuals,
    )
    assert all(
        (np.diff(leaf_totals.keys.astype(int)) > 0).all()
        for leaf_totals in totals.values()
    )
    for tree, leaf_values in enumerate(
        histograms.solve_leaves(trees, totals.get, SETTINGS)
    ):
        leaf_indices, sampled_rows = compute_leaf_indices(
            shard.bins, *trees[tree]
        ), sample_rows(shard.draws, tree, SETTINGS)
        sums, sizes = (
            np.bincount(leaf_indices[sampled_rows], weights, 32)
            for weights in (residuals[sampled_rows], None)
        )
        expected = SETTINGS.learning_rate * sums / (sizes + SETTINGS.l2)
        assert leaf_values == pytest.approx(expected, abs=1e-9)
        residuals = residuals - leaf_values[leaf_indices]


def test_finished_trees_with_common_splits_are_applied_together(shard):
    rng = np.random.default_rng(8)
    features = np.vstack([rng.integers(n, size=(20, 10)) for n in (3, 15)])
    split_bins = rng.choice(np.uint8([0, 9, 20, 30]), features.shape)
    forest = features, split_bins, quantize(rng.normal(size=(40, 1024)))
    assert (
        len(list(histograms._merge_trees([array[:20] for array in forest], 125))) == 1
    )
    (updated_shard,) = histograms.read_shards([shard.packed()], forest)
    assert np.array_equal(
        updated_shard.residuals, shard.residuals - predict_forest(shard.bins, forest)
    )


def test_branch_encoder_supports_splits_at_every_bin():
    bins = np.arange(256, dtype=np.uint8)[None].repeat(2, axis=0)
    encoder = BranchEncoder([(0, 127), *((1, split_bin) for split_bin in range(255))])
    assert encoder.of_rows(bins).tolist() == [256 * (n > 127) + n for n in range(256)]
