"""Tests that neighbour search by rater class matches brute force and scales near-linearly."""

import random

import pytest

from starcast.operators import class_search, filtering, meetings, rater_classes
from starcast.operators.filtering import SearchConfig
from starcast.operators.rating_index import BY_BUSINESS, BY_USER, index_ratings
from starcast.operators.similarity import (
    UNORDERED_PAIR,
    most_similar,
    compute_pair_weights,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_exchange_metrics,
    make_ratings_df,
    session_settings,
)
from tests.test_filtering import neighbours

HOT_BUSINESSES = ("hot0", "hot1", "hot2")


def make_hot_key_ratings(n_users: int) -> list[tuple]:
    """Generate ratings where most users rate three hot businesses and two long-tail ones.

    One high-activity user rates every hot business and 400 long-tail ones.
    """
    rng = random.Random(n_users)
    return [
        (f"u{user}", business, rng.randint(1, 5))
        for user in range(n_users)
        for business in [
            hot_business for hot_business in HOT_BUSINESSES if rng.random() < 0.95
        ]
        + [f"b{rng.randrange(n_users // 2)}" for _ in range(2)]
    ] + [
        ("busy", business, rng.randint(1, 5))
        for business in (*HOT_BUSINESSES, *map("b{}".format, range(400)))
    ]


def make_rating_scenarios(seed: int) -> list[list[tuple]]:
    """Generate small, varied rating datasets with disjoint IDs, so one search covers them all."""
    scenarios = []
    for scenario in range(24):
        rng = random.Random(100 * seed + scenario)
        long_tail = [f"{scenario}:b{i}" for i in range(rng.choice([3, 30, 200]))]
        popular = [f"{scenario}:hot{i}" for i in range(rng.choice([1, 2, 3, 5]))]
        scale = rng.choice([[5], [1, 5], [1, 2, 3, 4, 5], [-1, 2.5, 3.3, 4.1, 7]])
        ratings = [
            (f"{scenario}:u{user}", business, rng.choice(scale))
            for user in range(rng.choice([8, 60, 150]))
            for business in rng.choices(popular, k=rng.choice([0, 1, 3, 6]))
            + rng.choices(long_tail, k=rng.choice([0, 1, 2, 9]))
        ]
        # With enough duplicate ratings, a business with few raters becomes their anchor pivot.
        scenarios.append(
            ratings
            + [(f"{scenario}:u0", long_tail[1], scale[0])] * rng.choice([0, 600])
        )
    return scenarios


def collect_top_k_similar(spark, ratings, k, hot_raters=None, axis=BY_USER) -> list:
    index = index_ratings(make_ratings_df(spark, ratings), axis)
    decoded_df = index.name_entities(
        most_similar(index, k, hot_raters), entity="own", neighbour="other"
    )
    return decoded_df.select(
        "own", "list_rank", "other", "n_common", "weight"
    ).collect()


@pytest.fixture
def work(monkeypatch):
    """Record the row count of each self-join and each candidate set ranked by a search."""
    row_counts = []

    def record_count(df):
        row_counts.append(df.count())
        return df

    def self_join_spy(*args, original_join=meetings._meetings):
        return record_count(original_join(*args))

    def search_spy(
        requests_df, keys, candidates_fn, *args, original_search=class_search._deepened
    ):
        return original_search(
            requests_df,
            keys,
            lambda *fn_args: record_count(candidates_fn(*fn_args)),
            *args,
        )

    monkeypatch.setattr(meetings, "_meetings", self_join_spy)
    monkeypatch.setattr(class_search, "_deepened", search_spy)
    return row_counts


@pytest.mark.parametrize(("k", "share_asking"), [(1, 1.0), (4, 0.1)])
def test_neighbours_match_brute_force_on_random_scenarios(spark, k, share_asking):
    rng = random.Random(k)
    ratings = []
    pairs = []
    expected = []
    for scenario_ratings in make_rating_scenarios(k):
        users = (
            user for user, *_ in scenario_ratings[::2] if rng.random() < share_asking
        )
        scenario_pairs = [
            (user, rng.choice(scenario_ratings)[1], None) for user in users
        ]
        ratings = ratings + scenario_ratings
        pairs = pairs + scenario_pairs
        expected += brute_force.compute_neighbour_lists(
            scenario_ratings, scenario_pairs, k
        )
    assert_same_rows(
        neighbours(spark, ratings, pairs, k, SearchConfig(hot_raters=25)), expected
    )


@pytest.mark.parametrize(("k", "axis"), [(1, BY_USER), (3, BY_BUSINESS)])
def test_top_k_similar_matches_brute_force_on_random_scenarios(spark, k, axis):
    expected = [
        row
        for scenario in make_rating_scenarios(k)
        for row in brute_force.compute_top_k_similar(scenario, k)
    ]
    ratings = [
        (entity, pivot, stars) if axis == BY_USER else (pivot, entity, stars)
        for scenario in make_rating_scenarios(k)
        for entity, pivot, stars in scenario
    ]
    assert_same_rows(collect_top_k_similar(spark, ratings, k, 25, axis), expected)


def test_class_based_weights_match_self_join_weights(spark):
    ratings = sum(make_rating_scenarios(7)[:12], [])
    index = index_ratings(make_ratings_df(spark, ratings))
    requests = filtering.build_requests(make_ratings_df(spark, ratings[::40]), index)
    pairs_df = (
        filtering.get_candidates(requests, index).selectExpr(*UNORDERED_PAIR).distinct()
    )
    self_join_weights, class_based_weights = (
        compute_pair_weights(
            index,
            pairs_df,
            filtering.compute_required_overlaps(requests, index, search),
        ).collect()
        for search in (SearchConfig(), SearchConfig(hot_raters=25))
    )
    assert_same_rows(class_based_weights, self_join_weights)


def test_class_pair_sums_are_shuffled_once_and_joined_in_either_key_order(spark):
    sum_exprs = ("1L AS n", "2D AS x", "3D AS y", "4D AS xx", "9D AS yy", "6D AS xy")
    class_sums_df = spark.range(1, 50).selectExpr("id AS a", "7L AS b", *sum_exprs)
    class_pairs_df = spark.sql(
        "VALUES (1L, 7L), (7L, 1L), (9L, 7L), (7L, 9L), (7L, NULL)"
    )
    pair_sums_df = class_pairs_df.toDF("kin_a", "kin_b").selectExpr("*", *sum_exprs)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        totals_df = rater_classes._add_class_sums(pair_sums_df, class_sums_df)
        assert sum(get_exchange_metrics(totals_df, "shuffleRecordsWritten")) == 49 + 5
    actual = {(row.kin_a, row.kin_b): row.xx for row in totals_df.collect()}
    assert actual == {(1, 7): 8, (7, 1): 13, (9, 7): 8, (7, 9): 13, (7, None): 4}


def test_candidate_list_expands_when_all_candidates_share_a_long_tail_business(
    spark, work
):
    # All users agree on the hot businesses, but the first 30 disagree with "me" on a long-tail one.
    users = ["me", *(f"u{i:03}" for i in range(200))]
    ratings = [
        (user, *rating) for user in users for rating in zip(HOT_BUSINESSES, (1, 3, 5))
    ]
    ratings += [("me", "quiet", 5), *((user, "quiet", 1) for user in users[1:31])]
    assert_same_rows(
        collect_top_k_similar(spark, ratings, 2, 100),
        brute_force.compute_top_k_similar(ratings, 2),
    )
    assert len(work) == 2 + 3


def test_raters_with_rare_hot_business_sets_skip_nearest_mean_search(
    spark, monkeypatch
):
    rng, probe_counts = random.Random(1), []

    def search_spy(probes_df, *args, original_search=class_search.nearest_by_mean):
        probe_counts.append(probes_df.count())
        return original_search(probes_df, *args)

    monkeypatch.setattr(class_search, "nearest_by_mean", search_spy)
    ratings = [
        (f"u{n // 4}", f"b{rng.randrange(20)}", rng.randint(1, 5)) for n in range(800)
    ]
    pairs = [(f"u{user}", f"b{user % 20}", None) for user in range(200)]
    actual = neighbours(spark, ratings, pairs, 5, SearchConfig(hot_raters=10))
    assert_same_rows(actual, brute_force.compute_neighbour_lists(ratings, pairs, 5))
    assert sum(probe_counts) == 0


def test_neighbour_search_scales_near_linearly_with_hot_businesses(spark, work):
    def count_processed_rows(n_users: int) -> int:
        ratings = make_hot_key_ratings(n_users)
        pairs = [
            (f"u{user}", HOT_BUSINESSES[user % 3], None) for user in range(n_users)
        ]
        pairs += [("busy", "hot0", None), ("u5", "b1", None)]
        work.clear()
        actual = neighbours(spark, ratings, pairs, 10)
        if n_users == 2000:
            assert_same_rows(
                actual, brute_force.compute_neighbour_lists(ratings, pairs, 10)
            )
        return sum(work)

    assert count_processed_rows(8000) < 4.5 * count_processed_rows(2000) < 8000**2 / 20


def test_top_k_similar_scales_near_linearly_with_hot_businesses(spark, work):
    def count_processed_rows(n_users: int) -> int:
        work.clear()
        actual = collect_top_k_similar(spark, make_hot_key_ratings(n_users), 10)
        if n_users == 2000:
            assert_same_rows(
                actual,
                brute_force.compute_top_k_similar(make_hot_key_ratings(n_users), 10),
            )
        return sum(work)

    assert count_processed_rows(8000) < 4.5 * count_processed_rows(2000) < 8000**2 / 20
