"""Tests that model selection reuses computation shared between candidate models."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from starcast.models import boosting
from starcast.models.trees import BoostingSettings
from starcast.sources.tables import read_table
from tests.test_training_recovery import assert_same_forest, make_blocks

FAST_SETTINGS = BoostingSettings(rounds=3, depth=2, learning_rate=0.5)


@pytest.fixture(scope="module")
def pairs(spark, awkward_tables):
    return read_table(spark, awkward_tables, "score_pairs")


@pytest.fixture(autouse=True)
def counted_steps(monkeypatch):
    for name in ("quantile_thresholds", "_binned", "_one_pass"):
        monkeypatch.setattr(boosting, name, Mock(wraps=getattr(boosting, name)))


def test_passes_are_reused_only_until_excluded_feature_is_selected(spark):
    blocks = make_blocks(spark)
    settings = replace(FAST_SETTINGS, rounds=8)
    full_forest = boosting.train_forest(blocks, settings)
    pass_counts = {}
    for excluded_feature in (0, 2, 4):
        allowed_features = [
            feature for feature in range(6) if feature != excluded_feature
        ]
        boosting._one_pass.reset_mock()
        actual = boosting.train_forest(
            blocks, settings, allowed_features, unrestricted=full_forest
        )
        pass_counts[excluded_feature] = boosting._one_pass.call_count
        assert_same_forest(
            actual, boosting.train_forest(blocks, settings, allowed_features)
        )
    assert pass_counts[0] > pass_counts[2] > pass_counts[4] == 0
