"""Test that circle search matches brute-force neighbours without shuffling candidate pairs."""

import random
from dataclasses import replace

import pytest

from starcast.operators import circles, filtering
from starcast.operators.rating_index import index_ratings
from tests import brute_force
from tests.support import assert_same_rows, get_exchange_metrics, make_ratings_df
from tests.test_filtering import ALWAYS_SHORTLIST, RATING_MATRIX, RATINGS, neighbours
from tests.test_rater_classes import make_rating_scenarios

CIRCLE_SEARCH = filtering.SearchConfig(max_paired=0)


@pytest.fixture(autouse=True)
def without_other_routes(monkeypatch):
    monkeypatch.setattr(
        filtering.OverlapStrategy, "cheapest", lambda *_: filtering.OverlapStrategy()
    )


@pytest.mark.parametrize(
    ("k", "search", "limits"),
    [
        (10, CIRCLE_SEARCH, {}),
        (
            3,
            CIRCLE_SEARCH,
            {"LIST_LENGTH": 12, "HOME_LOAD": 900, "COPIES_PER_TASK": 64},
        ),
        (2, replace(ALWAYS_SHORTLIST, max_paired=0, min_raters=30), {"MAX_LOAD": 400}),
    ],
    ids=["plain", "hot pivots", "crowded pivots and busy entities"],
)
def test_circle_search_matches_brute_force_across_scenarios(
    spark, monkeypatch, k, search, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(circles, name, limit)
    rng = random.Random(k)
    ratings = []
    pairs = []
    expected = []
    for scenario_ratings in make_rating_scenarios(k):
        query_pairs = [
            (user, rng.choice(scenario_ratings)[1], None)
            for user, *_ in scenario_ratings[::3]
        ]
        ratings = ratings + scenario_ratings
        pairs = pairs + query_pairs
        expected += brute_force.compute_neighbour_lists(
            scenario_ratings, query_pairs, k
        )
    assert_same_rows(neighbours(spark, ratings, pairs, k, search), expected)


def test_finds_neighbours_for_duplicate_users_absent_from_candidate_lists(spark):
    duplicate_ratings = [
        (f"u{n}x", *rating)
        for n in range(1300)
        for rating in RATING_MATRIX["u1"].items()
    ]
    ratings = RATINGS + duplicate_ratings
    pairs = [
        (user, business, None)
        for user, *_ in ratings[::70]
        for business in ("b2", "b4")
    ]
    expected = brute_force.compute_neighbour_lists(ratings, pairs, 3)
    assert_same_rows(neighbours(spark, ratings, pairs, 3, CIRCLE_SEARCH), expected)


def test_finds_neighbours_when_circle_needs_no_candidate_list(spark, monkeypatch):
    monkeypatch.setattr(circles, "LIST_LENGTH", 5)
    ratings = [(f"u{n}", "hot", 1 + n / 8) for n in range(30)]
    actual = neighbours(
        spark, ratings, ratings, 2, replace(ALWAYS_SHORTLIST, max_paired=0)
    )
    assert_same_rows(actual, brute_force.compute_neighbour_lists(ratings, ratings, 2))


def test_null_id_handling_matches_join_based_search(spark, monkeypatch):
    monkeypatch.setattr(filtering, "TILE_PAIRS", 0)
    ratings = [
        *RATINGS,
        (None, "b4", 2),
        (None, "b1", 4),
        ("u1", None, 1),
        ("u5", None, 5),
    ]
    index = index_ratings(make_ratings_df(spark, ratings))
    requests = filtering.build_requests(make_ratings_df(spark, ratings), index)
    circle_df, join_df = (
        filtering.top_neighbours(requests, index, search=search)
        for search in (CIRCLE_SEARCH, filtering.EXACT_SEARCH)
    )
    assert_same_rows(circle_df.select(join_df.columns).collect(), join_df.collect())


def test_scores_candidate_pairs_without_shuffling_them(spark):
    ratings = spark.range(300 * 40).selectExpr(
        "id AS seq",
        "string(id div 40) AS user_id",
        "string(id % 40) AS business_id",
        "double(1 + pmod(hash(id), 5)) AS stars",
    )
    predictions = filtering.predict(
        ratings.filter("seq % 2 = 0"), index_ratings(ratings)
    )
    assert (
        max(get_exchange_metrics(predictions, "shuffleRecordsWritten")) <= 2 * 300 * 40
    )
