"""Tests for the data shuffled and collected per training pass, and for resuming after a crash."""

import pickle
import signal
import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from starcast.models import boosting, totals
from starcast.models.boosting import schedule_tree_starts, train_forest
from starcast.models.forest import pack_blocks
from starcast.models.histograms import Shard, compute_split_totals
from starcast.models.totals import Totals
from starcast.models.trees import BoostingSettings, quantize
from tests.test_boosting import sample

SETTINGS = BoostingSettings(rounds=24, depth=3, learning_rate=0.2, rounds_per_pass=3)
N_PASSES = schedule_tree_starts(SETTINGS)[-1] + SETTINGS.depth + 1

CRASHING_RUN_SCRIPT = """
import os, signal, sys
from starcast.session import build_session
from tests.test_training_recovery import SETTINGS, make_blocks, train_forest

def die(progress):
    if progress.n_finished >= 12:
        os.kill(os.getpid(), signal.SIGKILL)

spark = build_session(
    settings={
        "spark.master": "local[1]",
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{sys.argv[1]}/scratch",
    }
)
train_forest(make_blocks(spark), SETTINGS, journal=f"{sys.argv[1]}/journal", watch=die)
"""


def make_blocks(spark, seed=1):
    df, _, labels = sample(spark, 2100, seed)
    return pack_blocks(df, len(labels), labels.mean())


def assert_same_forest(actual, expected):
    for field in ("base", "features", "thresholds", "leaves"):
        assert np.array_equal(getattr(actual, field), getattr(expected, field))


@pytest.fixture(scope="module")
def blocks(spark):
    return make_blocks(spark)


@pytest.fixture(scope="module")
def undisturbed(blocks):
    return train_forest(blocks, SETTINGS)


@pytest.fixture
def passes(monkeypatch):
    monkeypatch.setattr(boosting, "_one_pass", Mock(wraps=boosting._one_pass))
    return boosting._one_pass


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**32 - 1), max_size=9), st.data())
def test_packed_totals_round_trip_losslessly(keys, data):
    element_strategy = st.just(0) | st.complex_numbers(
        allow_nan=False, allow_infinity=False
    )
    values = data.draw(
        arrays.arrays(complex, (2, len(keys), 3), elements=element_strategy)
    )
    unpacked = totals.unpack(
        totals.pack(Totals(np.array(sorted(keys), np.uint32), values))
    )
    assert unpacked.keys.tolist() == sorted(keys) and np.array_equal(
        unpacked.values, values
    )


def test_packing_compresses_deep_tree_histogram():
    rng, n_rows = np.random.default_rng(0), 200_000
    bins = rng.integers(32, size=(9, n_rows), dtype=np.uint8)
    random_draws = rng.integers(2**64, size=n_rows, dtype=np.uint64)
    shard = Shard(0, bins, quantize(rng.normal(size=n_rows)), random_draws)
    dense_totals = compute_split_totals(
        shard, 0, {0: (np.arange(9), np.full(9, 15))}, BoostingSettings()
    )
    assert (
        len(pickle.dumps(totals.pack(dense_totals))) < 0.45 * dense_totals.values.nbytes
    )


def test_tasks_preaggregate_shards_and_driver_collects_only_splits_and_leaves(
    spark, blocks, monkeypatch
):
    fast_settings = replace(SETTINGS, rounds=4)
    collected = []
    monkeypatch.setattr(boosting, "WIDENING_ROUNDS", 1)
    expected = train_forest(blocks, fast_settings)
    dataframe_cls = type(blocks.packed)

    def collect_spy(df, collect=dataframe_cls.collect):
        collected.append(collect(df))
        return collected[-1]

    monkeypatch.setattr(boosting, "summed", Mock(wraps=totals.summed))
    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    n_shards = 3 * spark.sparkContext.defaultParallelism
    sharded_blocks = pack_blocks(
        sample(spark, 2100, 1)[0], 2100, blocks.mean_label, n_shards
    )
    assert_same_forest(
        train_forest(sharded_blocks, fast_settings, shard_rows=1), expected
    )
    assert {call.args[1] for call in boosting.summed.mock_calls} == {n_shards // 3}
    thresholds, *pass_results = collected
    assert (
        len(thresholds) == 6
        and max(len(pickle.dumps(rows)) for rows in pass_results) < 1000
    )


def test_training_resumed_after_sigkill_produces_same_forest(
    blocks, undisturbed, passes, tmp_path
):
    command = [sys.executable, "-c", CRASHING_RUN_SCRIPT, str(tmp_path)]
    repo_root = Path(__file__).parents[1]
    assert (
        subprocess.run(command, cwd=repo_root, timeout=600).returncode
        == -signal.SIGKILL
    )
    progress_updates = []
    resumed_forest = train_forest(
        blocks, SETTINGS, journal=f"{tmp_path}/journal", watch=progress_updates.append
    )
    assert_same_forest(resumed_forest, undisturbed)
    assert progress_updates[-1] == (24, 12)
    assert (
        passes.call_count
        == sum(update.n_finished > 12 for update in progress_updates)
        < N_PASSES / 2
    )


def test_corrupt_checkpoints_are_skipped(
    blocks, undisturbed, passes, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "REFRESH_ROUNDS", 5)
    train_forest(blocks, SETTINGS, journal=str(tmp_path))
    *_, corrupt_file, _, truncated_file = sorted(tmp_path.glob("*/pass-*"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])
    corrupt_file.write_bytes(corrupt_file.read_bytes()[::-1])
    for _ in range(2):
        assert_same_forest(
            train_forest(blocks, SETTINGS, journal=str(tmp_path)), undisturbed
        )
        assert passes.call_count == N_PASSES + 2


def test_checkpoints_are_not_reused_for_different_data_or_settings(
    spark, blocks, tmp_path
):
    def train_and_count_restored_trees(*args) -> int:
        progress_updates = []
        train_forest(*args, journal=str(tmp_path), watch=progress_updates.append)
        return progress_updates[-1].n_kept

    tiny_settings = replace(SETTINGS, rounds=1, depth=1)
    assert (
        train_and_count_restored_trees(blocks, tiny_settings)
        == train_and_count_restored_trees(make_blocks(spark, seed=2), tiny_settings)
        == 0
    )
    assert (
        train_and_count_restored_trees(blocks, replace(tiny_settings, l2=1.0))
        == train_and_count_restored_trees(blocks, tiny_settings, [1, 2])
        == 0
    )
    assert train_and_count_restored_trees(make_blocks(spark), tiny_settings) == 1
