"""Tests for collaborative filtering against hand-computed cases and a brute-force reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.operators import approximate, filtering, meetings
from starcast.operators.rating_index import BY_BUSINESS, BY_USER, index_ratings
from starcast.operators.shortlist import build_shortlist
from starcast.operators.similarity import (
    to_directed_pairs,
    compute_correlations,
    estimate_join_rows,
    most_similar,
)
from starcast.plans import filtering_sql
from starcast.plans.filtering import (
    approx_cf_predict,
    load_index,
    load_unlabelled_pairs,
)
from tests import brute_force
from tests.support import assert_same_rows, make_ratings_df, run_sql

RATING_MATRIX = {
    "u1": {"b1": 5, "b2": 3, "b3": 1},
    "u2": {"b1": 4, "b2": 3, "b3": 2, "b4": 5},
    "u3": {"b1": 1, "b2": 3, "b3": 5, "b4": 2, "b5": 4},
    "u4": {"b1": 3, "b2": 3, "b4": 4, "b6": 2},
    "u5": {"b3": 4, "b4": 1},
    "u6": {"b4": 5},
    "u7": {"b1": 5, "b2": 1, "b3": 3, "b4": 3},
}
RATINGS = [
    (user, *rating) for user, row in RATING_MATRIX.items() for rating in row.items()
]
# Expected (user-based, item-based) predictions for each pair.
EXPECTED_PREDICTIONS = {
    ("u1", "b4"): (2.1, 1.599155),
    ("u1", "b5"): (-4.0, 3.098361),
    ("u1", "b6"): (3.0, 2.898305),
    ("u3", "b5"): (4.0, 2.975232),
    ("u9", "b1"): (3.6, 3.0),
    ("u2", "b9"): (3.0, 3.5),
    ("u9", "b9"): (3.0, 3.0),
}
ALWAYS_SHORTLIST = filtering.SearchConfig(
    min_raters=0, min_requests=0, min_candidates=0
)


def neighbours(spark, ratings, pairs, k, search=filtering.EXACT_SEARCH) -> list:
    index = index_ratings(make_ratings_df(spark, ratings))
    requests = filtering.build_requests(make_ratings_df(spark, pairs), index)
    neighbours_df = filtering.top_neighbours(requests, index, k, search)
    decoded_df = index.name_pivots(
        index.name_entities(neighbours_df, entity="user", neighbour="other")
    )
    columns = ("user", "business_id", "neighbour_rank", "other", "weight", "stars")
    return decoded_df.select(*columns).collect()


def make_skewed_ratings(seed: int, n_users: int, n_businesses: int) -> list[tuple]:
    """Generate skewed ratings where most users rate the business "hot" and a few others."""
    rng = random.Random(seed)
    return [
        (f"u{user}", business, rng.choice([1, 3, 4, 5, 5]))
        for user in range(n_users)
        for business in ["hot"] * (user % 5 > 0)
        + [
            f"b{rng.randrange(n_businesses)}"
            for _ in range(rng.choice([0, 1, 1, 2, 6]))
        ]
    ]


@pytest.mark.parametrize(("axis", "column"), [(BY_USER, 0), (BY_BUSINESS, 1)])
def test_predictions_match_hand_computed_values(spark, axis, column):
    pairs_df = make_ratings_df(spark, [(*pair, None) for pair in EXPECTED_PREDICTIONS])
    predictions_df = filtering.predict(
        pairs_df, index_ratings(make_ratings_df(spark, RATINGS), axis)
    )
    actual = {
        (row.user_id, row.business_id): row.prediction
        for row in predictions_df.collect()
    }
    assert actual == pytest.approx(
        {pair: by_axis[column] for pair, by_axis in EXPECTED_PREDICTIONS.items()},
        abs=1e-6,
    )


def test_neighbours_rank_by_signed_weight(spark):
    pairs_df = make_ratings_df(spark, [("u1", "b4", None)])
    index = index_ratings(make_ratings_df(spark, RATINGS))
    row = filtering.predict_for_sizes(pairs_df, index, {"two": 2, "five": 5}).first()
    assert (row.two, row.five) == pytest.approx((3.105263, 3.466667), abs=1e-6)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ABCDEabc"),
            st.sampled_from("ABpqr"),
            st.sampled_from([1.0, 2.5, 3.3, 4.0, 5.0, None]),
        ),
        min_size=20,
        max_size=60,
    )
)
def test_neighbours_match_brute_force_on_small_random_inputs(spark, ratings):
    ratings = [("A", "A", 1.0), *ratings]
    pairs = ratings[::4]
    expected = brute_force.compute_neighbour_lists(ratings, pairs, 3)
    assert_same_rows(neighbours(spark, ratings, pairs, 3), expected)


@pytest.mark.parametrize(("n_businesses", "k"), [(200, 10), (200, 2), (6, 3)])
def test_shortlist_search_matches_brute_force_on_skewed_data(spark, n_businesses, k):
    ratings = make_skewed_ratings(seed=k, n_users=400, n_businesses=n_businesses)
    ratings += [("busy", f"b{i}", 1 + i % 5) for i in range(n_businesses)]
    pairs = [
        (user, business, None) for user, *_ in ratings for business in ("hot", "b1")
    ]
    expected = brute_force.compute_neighbour_lists(ratings, pairs, k)
    assert_same_rows(neighbours(spark, ratings, pairs, k, ALWAYS_SHORTLIST), expected)


@pytest.mark.parametrize("k", [1, 4])
def test_shortlist_search_matches_brute_force_on_random_scenarios(spark, k):
    # The scenarios have disjoint IDs, so one search covers them all.
    ratings, pairs, expected = [], [], []
    for scenario in range(20):
        rng = random.Random(100 * k + scenario)
        users = [f"{scenario}:u{i}" for i in range(rng.choice([8, 40, 150]))]
        long_tail = [f"{scenario}:b{i}" for i in range(rng.choice([2, 20, 200]))]
        popular = [f"{scenario}:hot{i}" for i in range(rng.choice([1, 2, 3]))]
        scale = rng.choice([[5], [1, 5], [1, 2, 3, 4, 5], [-1, 2.5, 3.3, 4.1, 7]])
        scenario_ratings = [
            (user, business, rng.choice(scale))
            for user in users
            for business in rng.choices(popular, k=rng.choice([0, 1, 2]))
            + rng.choices(long_tail, k=rng.choice([0, 1, 2, 9]))
        ]
        scenario_pairs = [
            (user, rng.choice([*popular, long_tail[0]]), None) for user in users
        ]
        ratings += scenario_ratings
        pairs += scenario_pairs
        expected += brute_force.compute_neighbour_lists(
            scenario_ratings, scenario_pairs, k
        )
    assert_same_rows(neighbours(spark, ratings, pairs, k, ALWAYS_SHORTLIST), expected)


def test_per_entity_candidate_scoring_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(filtering, "TILE_PAIRS", 0)
    monkeypatch.setattr(meetings, "BUSY_PIVOTS", 3)
    ratings = make_skewed_ratings(seed=3, n_users=200, n_businesses=30)
    pairs = [
        (user, business, None) for user, *_ in ratings for business in ("hot", "b1")
    ]
    expected = brute_force.compute_neighbour_lists(ratings, pairs, 4)
    assert_same_rows(neighbours(spark, ratings, pairs, 4), expected)


def test_shortlist_search_breaks_rounded_weight_ties_by_id(spark):
    # All mean differences round to the same weight, so the smallest IDs rank first
    # even though their means are farthest from the target user's.
    ratings = [(f"u{99 - step}", "hot", 4 + step * 1e-12) for step in range(60)] + [
        ("me", "b", 3)
    ]
    pairs = [("me", "hot", None)]
    actual = neighbours(spark, ratings, pairs, 2, ALWAYS_SHORTLIST)
    assert sorted(row.other for row in actual) == ["u40", "u41"]


def test_users_with_identical_ratings_avoid_all_pairs_comparison(spark):
    cloned_ratings = [
        (f"u{n}x", *rating)
        for n in range(1300)
        for rating in RATING_MATRIX["u1"].items()
    ]
    ratings = RATINGS + cloned_ratings + [("u77x", "b1", 5)]
    pairs = [
        (user, business, None) for user, *_ in ratings[::7] for business in ("b2", "b4")
    ]
    expected = brute_force.compute_neighbour_lists(ratings, pairs, 3)
    assert_same_rows(neighbours(spark, ratings, pairs, 3), expected)
    assert_same_rows(neighbours(spark, ratings, pairs, 3, ALWAYS_SHORTLIST), expected)
    index = index_ratings(make_ratings_df(spark, ratings))
    assert compute_correlations(index.for_top(3)).count() < 12 * index.n_entities
    similar_df = index.name_entities(
        most_similar(index, 2), entity="user", neighbour="other"
    )
    similar_by_user = (
        similar_df.orderBy("list_rank").toPandas().groupby("user").other.agg(list)
    )
    assert (similar_by_user["u0x"], similar_by_user["u999x"]) == (
        ["u1", "u1000x"],
        ["u0x", "u1"],
    )


def test_shortlist_size_is_bounded_for_hot_business(spark):
    index = index_ratings(
        make_ratings_df(spark, make_skewed_ratings(1, n_users=4000, n_businesses=2000))
    )
    pairs_df = make_ratings_df(
        spark, [(f"u{user}", "hot", None) for user in range(4000)]
    )
    requests = filtering.build_requests(pairs_df, index)
    correlations_df = to_directed_pairs(compute_correlations(index).drop("n_common"))
    shortlist_df = build_shortlist(
        requests.rows, index.cells, correlations_df, depth=20
    )
    assert requests.n_candidates > 10_000_000
    assert shortlist_df.count() < 100 * requests.rows.count()


@pytest.mark.parametrize("n_popular", [2, 3])
def test_join_scales_linearly_when_hot_businesses_are_not_requested(spark, n_popular):
    def count_overlaps(n_users: int) -> int:
        rng = random.Random(n_users)
        popular = [f"hot{n}" for n in range(n_popular)]
        ratings = [
            (f"u{user}", business, rng.randint(1, 5))
            for user in range(n_users)
            for business in popular
            + [f"b{rng.randrange(n_users // 2)}" for _ in range(3)]
        ]
        pairs = [
            (f"u{user}", f"b{rng.randrange(n_users // 2)}", None)
            for user in range(n_users)
        ]
        index = index_ratings(make_ratings_df(spark, ratings))
        requests = filtering.build_requests(make_ratings_df(spark, pairs), index)
        estimates = estimate_join_rows(index, requests.rows, requests.askers)
        assert estimates.walking < 50 * n_users and estimates.meeting > n_users**2 / 2
        if n_users == 8000:
            sample_pairs = {pair[:2] for pair in pairs[:40]}
            users, businesses = map(set, zip(*sample_pairs))
            users |= {user for user, business, _ in ratings if business in businesses}
            expected = brute_force.compute_neighbour_lists(
                [row for row in ratings if row[0] in users], sample_pairs, 10
            )
            actual = neighbours(spark, ratings, pairs, 10)
            assert_same_rows(
                (row for row in actual if row[:2] in sample_pairs), expected
            )
        return filtering.compute_required_overlaps(requests, index).count()

    assert count_overlaps(8000) < 4.5 * count_overlaps(2000) < 10 * 8000


def test_approximate_predictions_are_within_tolerance_of_exact(spark, large_tables):
    exact = {
        row[0]: row[3]
        for row in run_sql(filtering_sql.CF_PREDICT_USER, large_tables)[1]
    }
    rater_counts_sql = "SELECT business_id, count(DISTINCT user_id) FROM ratings WHERE stars > 0 GROUP BY 1"
    rater_counts = dict(run_sql(rater_counts_sql, large_tables)[1])
    approx_pdf = approx_cf_predict(spark, large_tables).toPandas()
    abs_errors = (approx_pdf.prediction - approx_pdf.seq.map(exact)).abs()
    assert sorted(approx_pdf.seq) == sorted(exact)
    assert (
        approx_pdf.n_raters == approx_pdf.business_id.map(rater_counts).fillna(0)
    ).all()
    assert approx_pdf.prediction.abs().max(skipna=False) <= 5
    assert abs_errors[approx_pdf.n_raters <= approximate.MAX_RATERS].max() < 1e-9
    assert abs_errors[approx_pdf.n_raters > approximate.MAX_RATERS].mean() < 0.05


def test_approximate_shortlists_have_high_recall(spark, large_tables):
    index = load_index(spark, large_tables)
    requests = filtering.build_requests(
        load_unlabelled_pairs(spark, large_tables), index
    )
    hot_requests_df = requests.rows.where(f"popularity > {approximate.MAX_RATERS}")
    exact = filtering.top_neighbours(
        filtering.materialize_requests(hot_requests_df, index), index
    )
    exact, shortlisted = (
        set(df.select("entity", "pivot", "neighbour").collect())
        for df in (
            exact,
            approximate.shortlist_candidates(
                hot_requests_df, index, filtering.DEFAULT_NEIGHBOURS
            ),
        )
    )
    assert len(exact) > 1000 and len(exact & shortlisted) >= 0.9 * len(exact)


def test_approximate_search_prunes_candidates_independently_of_other_requests(spark):
    index = index_ratings(
        make_ratings_df(spark, make_skewed_ratings(1, n_users=2500, n_businesses=900))
    )
    pairs = [(f"u{user}", "hot", None) for user in range(300)]
    requests = filtering.build_requests(make_ratings_df(spark, pairs), index)
    assert (
        approximate.shortlist_candidates(requests.rows, index, 10).count()
        < requests.n_candidates / 5
    )
    subset_predictions, all_predictions = (
        approximate.predict(make_ratings_df(spark, batch), index).collect()
        for batch in (pairs[:9], pairs)
    )
    assert_same_rows(
        subset_predictions, (row for row in all_predictions if row.seq < 9)
    )


def test_approximate_predictions_cover_edge_case_pairs(spark, awkward_tables):
    exact = {
        row[0]: row[3]
        for row in run_sql(filtering_sql.CF_PREDICT_USER, awkward_tables)[1]
    }
    approx_pdf = approx_cf_predict(spark, awkward_tables, max_raters=0).toPandas()
    assert len(approx_pdf) == len(exact)
    assert (approx_pdf.prediction - approx_pdf.seq.map(exact)).abs().mean(
        skipna=False
    ) < 0.05
