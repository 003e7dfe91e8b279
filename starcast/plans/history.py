"""Jobs for point-in-time features and year-by-year model backtesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.models.backtest import predict_year, build_year_report
from starcast.models.selection import COMPARISON_SETTINGS
from starcast.models.trees import BoostingSettings
from starcast.operators.history import (
    HISTORY_FEATURES,
    POINT_IN_TIME_KEYS,
    get_dated_reviews,
    compute_point_in_time_features,
)
from starcast.operators.joins import lookup_join
from starcast.operators.keyed import stack
from starcast.operators.ratings import filter_labelled
from starcast.session import map_concurrently
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_table
from starcast.storage import materialize, new_shared_path


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 11 features per user, business and review date, using only data before that date."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("reviews", "tips", "user_profiles")
    )
    return compute_point_in_time_features(*tables)


def model_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = (2017, 2018, 2019),
    settings: BoostingSettings = COMPARISON_SETTINGS,
) -> DataFrame:
    """For each year, train on earlier reviews, write the predictions and report their error."""
    reviews = filter_labelled(get_dated_reviews(read_table(spark, data_dir, "reviews")))
    labels = reviews.select(F.xxhash64("*").alias("seq"), *POINT_IN_TIME_KEYS, "stars")
    features = point_in_time_features(spark, data_dir)
    examples = materialize(lookup_join(labels, features, POINT_IN_TIME_KEYS, "inner"))

    def predict(year: int) -> DataFrame:
        return predict_year(examples, list(HISTORY_FEATURES), year, settings)

    table = StoredTable(spark, output or new_shared_path(spark, "backtest"))
    table.replace(stack(map_concurrently(spark, predict, years)))
    return stack(
        map_concurrently(
            spark, lambda year: build_year_report(examples, table.read(), year), years
        )
    )
