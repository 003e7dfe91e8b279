"""Tests for feature vectors, using hand-computed values for a few user-business pairs."""

from datetime import date

import pytest

from starcast.operators.activity import REVIEW_FEATURES, VISIT_FEATURES
from starcast.operators.features import FEATURES, PROFILE_FEATURES, USER_FEATURES
from starcast.plans.features import scoring_feature_matrix
from tests.support import write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    cafe = {"business_id": "cafe"}
    pairs = (
        ("ann", "cafe"),
        ("nobody", "quiet"),
        ("ann", "nowhere"),
        ("ann", "undated"),
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        score_pairs=[
            {"user_id": user, "business_id": business} for user, business in pairs
        ],
        user_profiles=[
            {"user_id": "ann", "fans": 9, "useful": 4},
            {"user_id": "ann", "fans": 2**24 + 1, "member_since": "2016-1-5"},
        ],
        businesses=[
            {**cafe, "stars": 4.5, "review_count": 7, "is_open": 1, "latitude": 36.5},
            {"business_id": "quiet", "attributes": {"RestaurantsPriceRange2": " 3"}},
        ],
        reviews=[
            {**cafe, "useful": 1, "funny": 0, "cool": 2, "review_date": "2019-12-22"},
            {**cafe, "useful": 2, "funny": 1, "cool": 0, "review_date": "2019-12-01"},
            {**cafe, "review_date": "unknown"},
        ],
        checkins=[
            {**cafe, "time_slots": {"Mon-8": 9}},
            {**cafe, "time_slots": {"Fri-20": 1}},
        ],
        tips=[
            *(
                {**cafe, "tip_date": day}
                for day in ("2019-12-22", "2019-12-31", "2019-12-01")
            ),
            *(
                {"business_id": "undated", "tip_date": day}
                for day in ("", "2019-12-31")
            ),
        ],
        photos=[cafe, cafe],
    )


@pytest.fixture(scope="module")
def values(spark, tables):
    rows = {
        row.business_id: row for row in scoring_feature_matrix(spark, tables).collect()
    }
    return lambda business_id, columns: [
        rows[business_id][column] for column in columns
    ]


def test_feature_vector_has_32_features_in_fixed_order():
    assert len(set(FEATURES)) == 32
    assert (FEATURES[0], FEATURES[4], FEATURES[10], FEATURES[27], FEATURES[31]) == (
        "review_useful",
        "business_review_count",
        "user_review_count",
        "user_age_days",
        "photo_count",
    )


def test_visit_features_use_last_checkin_record_and_first_tip_date(values):
    assert values("cafe", VISIT_FEATURES) == [1, 3, 10, 2]
    assert values("undated", VISIT_FEATURES) == [0, 2, None, 0]


def test_review_means_skip_nulls(values):
    assert values("cafe", REVIEW_FEATURES) == [1.5, 0.5, 1.0, 20.5]


def test_defaults_apply_only_to_businesses_with_a_profile(values):
    assert values("cafe", PROFILE_FEATURES) == [7, 4.5, 1, 2.5, 36.5, 0]
    assert values("quiet", PROFILE_FEATURES) == [None, None, None, 3, 0, 0]
    assert values("nowhere", REVIEW_FEATURES + PROFILE_FEATURES) == [None] * 10
    assert (
        values("nowhere", VISIT_FEATURES) == values("quiet", VISIT_FEATURES) == [0] * 4
    )


def test_user_features_use_latest_record_cast_to_float32(values):
    assert values("cafe", ["user_fans", "user_useful", "user_age_days"]) == [
        2**24,
        None,
        1457,
    ]
    assert values("quiet", USER_FEATURES) == [None] * 18


def test_age_features_are_relative_to_as_of_date(spark, tables):
    features_df = scoring_feature_matrix(spark, tables, as_of=date(2020, 1, 11))
    row = features_df.filter("business_id = 'cafe'").first()
    assert (row.review_age_days, row.tip_age_days, row.user_age_days) == (
        30.5,
        20,
        1467,
    )
