"""Tests for integer ID encoding and hot key handling in models that repeatedly join ratings."""

import random
import re

import numpy as np
import pytest

from starcast import storage
from starcast.models import id_codes
from starcast.models.autoencoder import AutoencoderSettings, fit_autoencoder
from starcast.models.factors import fit_factors
from starcast.models.offsets import fit_offsets
from tests.support import make_ratings_df


@pytest.fixture
def ratings(spark):
    """Return ratings where only user 0 and business 0 have more than 15 rows each."""
    rng = random.Random(1)
    pairs = [(n % 30, n * 7 % 31) for n in range(120)]
    pairs += [pair for n in range(30) for pair in ((0, n), (n, 0))]
    return make_ratings_df(
        spark, [(f"u{u}", f"b{b}", rng.randint(1, 5)) for u, b in pairs]
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture each intermediate DataFrame before it is materialized."""
    captured_dfs = []

    def write_spy(df, *args, original_write=storage._written):
        captured_dfs.append(df)
        return original_write(df, *args)

    monkeypatch.setattr(storage, "_written", write_spy)
    return captured_dfs


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_hot_key_handling_preserves_fit(fit, monkeypatch):
    def fit_and_collect_params() -> dict:
        model = fit()
        rows = model.users.collect() + model.businesses.collect()
        return {row[0]: [row.offset, *row.vector] for row in rows}

    with monkeypatch.context() as patch:
        patch.setattr(id_codes, "BUSY_RATINGS", 15)
        with_hot_keys = fit_and_collect_params()
    baseline = fit_and_collect_params()
    assert (
        with_hot_keys.keys() == baseline.keys()
        and len(baseline) == 61
        and {"u0", "b0"} < baseline.keys()
    )
    assert all(
        np.allclose(with_hot_keys[key], baseline[key], atol=1e-7) for key in baseline
    )


def test_factors_shuffle_encoded_ratings_instead_of_normal_equations(
    ratings, stored, monkeypatch
):
    assert_hot_key_handling_preserves_fit(
        lambda: fit_factors(ratings, 2, iterations=1), monkeypatch
    )
    assert stored[-1].dtypes[0] == ("business_id", "bigint")
    assert not re.search(r"Exchange.*\n.*partial_sum", get_physical_plan(stored[-1]))


def test_autoencoder_shuffles_by_user_once_per_epoch(ratings, stored, monkeypatch):
    settings = AutoencoderSettings(size=2, epochs=2)
    assert_hot_key_handling_preserves_fit(
        lambda: fit_autoencoder(ratings, settings), monkeypatch
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*user_id", get_physical_plan(stored[-1])
            )
        )
        == 1
    )


def test_offset_iterations_use_encoded_ids(ratings, stored):
    users = fit_offsets(ratings).users.collect()
    assert {row.user_id for row in users} == {f"u{user}" for user in range(30)}
    iteration_schemas = [dict(df.dtypes) for df in stored if "response" in df.columns]
    assert {schema["business_id"] for schema in iteration_schemas} == {"bigint"}


def get_shuffled_columns(plan) -> set[str]:
    """Return the names of all columns shuffled by a physical plan, excluding cached subplans."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    columns, children = set(), plan.children()
    if plan.nodeName() == "Exchange":
        columns.update(plan.schema().fieldNames())
    return columns.union(
        *(get_shuffled_columns(children.apply(n)) for n in range(children.size()))
    )


@pytest.mark.parametrize(
    ("fit", "result"),
    [
        (fit_offsets, "response"),
        (lambda ratings: fit_factors(ratings, 2, iterations=2), "vector"),
        (
            lambda ratings: fit_autoencoder(
                ratings, AutoencoderSettings(size=2, epochs=2)
            ),
            "w0",
        ),
    ],
    ids=["offsets", "factors", "autoencoder"],
)
def test_training_steps_do_not_reshuffle_ratings(
    spark, ratings, monkeypatch, fit, result
):
    step_shuffles = []
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs

    def write_spy(df, *args, original_write=storage._written):
        if result in df.columns:
            step_shuffles.append(
                get_shuffled_columns(df._jdf.queryExecution().executedPlan())
            )
        return original_write(df, *args)

    monkeypatch.setattr(storage, "_written", write_spy)
    cached_before = set(get_cached_rdds())
    fit(ratings)
    rating_col = "n" if fit is fit_offsets else "residual"
    assert (
        len(step_shuffles) > 2
        and step_shuffles[-1]
        and not any(rating_col in columns for columns in step_shuffles)
    )
    assert set(get_cached_rdds()) <= cached_before
