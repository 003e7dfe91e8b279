"""Tests for column expressions against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starcast.functions.business import checkin_total, coordinate, price_range
from starcast.functions.text import days_since, plain_decimal
from starcast.functions.weights import blend, pearson
from starcast.session import create_small_df


def assert_column_results(spark, column_fn, data_type: str, cases: list[tuple]) -> None:
    input_df = create_small_df(
        spark, [(value,) for value, _ in cases], f"value {data_type}"
    )
    assert [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()] == [
        expected for _, expected in cases
    ]


def test_days_since_counts_whole_days_for_valid_dates_only(spark):
    valid_cases = [
        ("2019-01-01", 365),
        ("2016-1-5", 1457),
        ("2020-01-03", -2),
        ("2016-02-29", 1402),
    ]
    invalid_inputs = [
        None,
        "",
        "2017-02-30",
        "2016",
        "2016-01-05 10:00:00",
        "2016-01-05\n",
        "0000-1-1",
    ]
    assert_column_results(
        spark,
        days_since,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_days_since_accepts_date_type_and_custom_as_of_date(spark):
    assert_column_results(
        spark,
        lambda col: days_since(col, date(2000, 1, 3)),
        "date",
        [(date(2000, 1, 1), 2)],
    )


def test_plain_decimal_returns_null_for_other_formats(spark):
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "1e3",
        "4d",
        "+1",
        ".5",
        "5.",
        "1,5",
        "4\t",
        "４",
        None,
    ]
    valid_cases = [("3", 3.0), (" -4.50 ", -4.5), ("007", 7.0)]
    assert_column_results(
        spark,
        plain_decimal,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_price_range_uses_default_unless_exact_key_has_numeric_value(spark):
    key = "RestaurantsPriceRange2"
    invalid_inputs = [None, {}, {key.lower(): "1"}, {key: "None"}, {key: None}]
    cases = [
        ({key: "2"}, 2.0),
        ({key: " 3"}, 3.0),
        *((attributes, 2.5) for attributes in invalid_inputs),
    ]
    assert_column_results(spark, price_range, "map<string,string>", cases)


def test_missing_coordinates_and_checkins_are_zero(spark):
    assert_column_results(spark, coordinate, "double", [(36.1, 36.1), (None, 0.0)])
    checkin_cases = [
        ({"Mon-8": 2, "Fri-20": 3, "x": None}, 5),
        ({}, 0),
        (None, 0),
        ({"Mon-8": None}, 0),
    ]
    assert_column_results(spark, checkin_total, "map<string,bigint>", checkin_cases)


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        ([5, 3, 1], [4, 3, 2], 1.0),
        ([5, 3, 1], [1, 3, 5], -1.0),
        ([5, 3, 1], [5, 1, 3], 0.5),
        ([5, 3], [3, 3], 0.0),
        ([3.3] * 7, [1, 2, 3, 4, 5, 1, 2], 0.0),
    ],
)
def test_pearson_from_sums(spark, x, y, expected):
    df = create_small_df(spark, zip(x, y), "x double, y double")
    sums = (F.sum(F.expr(term)) for term in ("1", "x", "y", "x * x", "y * y", "x * y"))
    assert df.select(pearson(*sums)).first()[0] == expected


def test_blend_is_not_clipped(spark):
    df = create_small_df(spark, [(2.1, 4.0), (-4.0, 1.0)], "cf double, model double")
    blended = df.select(blend(F.col("cf"), F.col("model"))).collect()
    assert [row[0] for row in blended] == pytest.approx([3.886, 0.7])
