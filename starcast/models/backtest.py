"""Time-based backtesting: train on earlier years and evaluate on the following year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.boosting import train_forest
from starcast.models.forest import pack_blocks
from starcast.models.rating_model import with_vectors
from starcast.models.trees import BoostingSettings
from starcast.operators.history import POINT_IN_TIME_KEYS
from starcast.operators.joins import lookup_join
from starcast.operators.scaling import Scaler
from starcast.schema import PAIR_KEY


def predict_year(
    examples: DataFrame, features: Sequence[str], year: int, settings: BoostingSettings
) -> DataFrame:
    """Predict the examples in ``year`` using a scaler and model fitted on earlier examples.

    ``examples`` must contain the point-in-time keys (including ``seq``), ``stars`` and the features.
    ``prediction`` is null if there are no earlier examples.
    """
    train_df = _filter_before_year(examples, year)
    min_max_exprs = (
        f"struct(double(min({name})), double(max({name})))" for name in features
    )
    n_train, mean_stars, *feature_ranges = train_df.selectExpr(
        "count(*)", "avg(stars)", *min_max_exprs
    ).first()
    scaler = Scaler(dict(zip(features, feature_ranges)))
    prediction = F.lit(None).cast("double")
    if n_train:
        labelled_df = with_vectors(train_df, scaler, features).withColumnRenamed(
            "stars", "label"
        )
        forest = train_forest(pack_blocks(labelled_df, n_train, mean_stars), settings)
        prediction = forest.predict(F.col("vector"))
    test_df = with_vectors(
        examples.filter(f"year(review_day) = {year}"), scaler, features
    )
    return test_df.select(*POINT_IN_TIME_KEYS, "stars", prediction.alias("prediction"))


def build_year_report(
    examples: DataFrame, predictions: DataFrame, year: int
) -> DataFrame:
    """Return one row with train, test and cold-start counts, and model and mean-baseline RMSE."""
    train_df = _filter_before_year(examples, year)
    n_train, mean_stars = train_df.selectExpr("count(*)", "avg(stars)").first()
    test_df = predictions.filter(f"year(review_day) = {year}").withColumn(
        "mean", F.lit(mean_stars).cast("double")
    )
    for key in PAIR_KEY:
        test_df = lookup_join(
            test_df, train_df.selectExpr(key, f"true AS known_{key}").distinct(), key
        )
    return test_df.selectExpr(
        f"{year} AS test_year",
        f"{n_train}L AS n_train",
        "count(*) AS n_test",
        "count_if(known_user_id IS NULL OR known_business_id IS NULL) AS n_cold",
        "sqrt(avg(pow(stars - mean, 2))) AS baseline_rmse",
        "sqrt(avg(pow(stars - prediction, 2))) AS rmse",
    )


def _filter_before_year(examples: DataFrame, year: int) -> DataFrame:
    return examples.filter(f"review_day < make_date({year}, 1, 1)")
