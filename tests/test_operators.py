"""Tests for feature scaling, evaluation, sketches and connected components."""

import random

import numpy as np
import pytest
from starcast.operators.components import find_connected_components
from starcast.operators.profiling import estimate_distinct_reviewers
from starcast.operators.scaling import Scaler
from starcast.plans import features_sql, profiling, ratings
from starcast.session import create_small_df
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_ratings_df,
    run_sql,
    run_sql_to_pandas,
)


def test_scaling_keeps_nulls_and_does_not_clip(spark):
    scaler = Scaler(
        {"a": (1.0, 3.0), "same": (7.0, 7.0), "c": (2.0, 4.0), "never": (None, None)}
    )
    schema = "id int, a float, same float, c float, never float"
    df = create_small_df(spark, [(1, 5, 9, 0, 1), (2, 2, 7, None, None)], schema)
    assert scaler.transform(df).collect() == [
        (1, 2, 2, -1, None),
        (2, 0.5, 0, None, None),
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_distinct_reviewer_estimate_is_exact_at_low_cardinality(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact_sql = """SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers
               FROM reviews GROUP BY 1"""
    assert_matches_sql(
        profiling.approx_distinct_reviewers(spark, tables_dir), exact_sql, tables_dir
    )


def test_distinct_reviewer_estimate_ignores_duplicates_at_high_cardinality(spark):
    reviews_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "'hot' AS business_id", "string(id) user_id"
    )
    baseline, with_duplicates = (
        estimate_distinct_reviewers(df).first()
        for df in (reviews_df, reviews_df.union(reviews_df).repartition(7))
    )
    assert (
        baseline.n_reviewers
        == with_duplicates.n_reviewers
        == pytest.approx(200_000, rel=0.03)
    )


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables"])
def test_approximate_quantiles_are_within_rank_error_bound(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    features_pdf = run_sql_to_pandas(features_sql.TRAINING_FEATURE_MATRIX, tables_dir)
    rows = profiling.approx_feature_quantiles(spark, tables_dir).collect()
    assert len({row[:2] for row in rows}) == 224
    for feature, pct, n, value in rows:
        values = features_pdf[feature].to_numpy(float)
        assert n == np.isfinite(values).sum() and (value is None) == (n == 0)
        if n:
            assert value in values
            assert (values < value).sum() <= (pct / 100 + 0.001) * n + 1
            assert (values <= value).sum() >= (pct / 100 - 0.001) * n - 1


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_rating_graph_components_match_brute_force(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    edges = run_sql(
        "SELECT user_id, business_id FROM ratings WHERE stars IS NOT NULL", tables_dir
    )[1]
    actual = ratings.rating_graph_components(spark, tables_dir).collect()
    assert_same_rows(actual, brute_force.components(edges))


def test_components_handle_long_chains_and_overlapping_user_and_business_ids(spark):
    user_ids = [f"n{i}" for i in range(200)]
    random.Random(3).shuffle(user_ids)
    chain = [(user, f"at-{i}") for i in range(199) for user in user_ids[i : i + 2]]
    edges = [*chain, ("alone", user_ids[0]), ("at-0", "elsewhere")]
    rows = [(*edge, 3.0) for edge in edges] + [("alone", "at-5", None)]
    actual = find_connected_components(make_ratings_df(spark, rows)).collect()
    assert_same_rows(actual, brute_force.components(edges))
