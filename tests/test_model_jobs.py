"""Tests for trained models, using held-out accuracy and brute-force references."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starcast.models.autoencoder import AutoencoderSettings, fit_autoencoder
from starcast.models.factors import fit_factors
from starcast.models.offsets import fit_offsets
from starcast.plans import history, ratings_sql
from starcast.plans.text_sql import day
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_table
from tests import brute_force
from tests.support import (
    make_ratings_df,
    run_sql_to_pandas,
)

CANDIDATES_SQL = """
WITH places AS (FROM businesses QUALIFY seq = max(seq) OVER (PARTITION BY business_id)),
rated AS (SELECT DISTINCT user_id, business_id FROM ratings WHERE stars IS NOT NULL),
homes AS (
    SELECT user_id, first(city ORDER BY n DESC, city) AS city
    FROM (SELECT user_id, city, count(*) AS n FROM rated JOIN places USING (business_id)
          WHERE city IS NOT NULL GROUP BY ALL)
    GROUP BY user_id)
SELECT user_id, city, business_id
FROM homes JOIN places USING (city) ANTI JOIN rated USING (user_id, business_id)
WHERE is_open = 1"""


def test_backtest_beats_historical_mean_baseline_each_year(
    spark, medium_tables, tmp_path
):
    years = (1990, 2018, 2019)
    report = sorted(
        history.model_backtest_job(spark, medium_tables, str(tmp_path), years).collect()
    )
    reviews_sql = f"SELECT user_id, business_id, stars, {day('review_date')} AS review_day FROM reviews"
    reviews_pdf = run_sql_to_pandas(
        f"SELECT *, year(review_day) AS year FROM ({reviews_sql})", medium_tables
    ).dropna()
    assert report[0] == (1990, 0, 0, 0, None, None)
    for row in report[1:]:
        train_pdf = reviews_pdf[reviews_pdf.year < row.test_year]
        test_pdf = reviews_pdf[reviews_pdf.year == row.test_year]
        is_warm_start = test_pdf.user_id.isin(
            train_pdf.user_id
        ) & test_pdf.business_id.isin(train_pdf.business_id)
        baseline_rmse = ((test_pdf.stars - train_pdf.stars.mean()) ** 2).mean() ** 0.5
        assert row[1:5] == pytest.approx(
            (len(train_pdf), len(test_pdf), (~is_warm_start).sum(), baseline_rmse)
        )
        assert row.rmse < 0.9 * baseline_rmse
    assert StoredTable(spark, str(tmp_path)).read().count() == sum(
        row.n_test for row in report
    )


def test_offsets_converge_on_ill_conditioned_data(spark):
    # Each pair in the chain repeats so often that regularization barely constrains the offsets,
    # so alternating mean updates would converge very slowly.
    chain = [(f"u{(n + 1) // 2}", f"b{n // 2}", 1 + n * n % 5) for n in range(9)]
    ratings_df = make_ratings_df(spark, chain * 3000)
    pairs_df = make_ratings_df(
        spark, [("u0", "b4", None), ("u4", "new", None), ("new", "b0", None)]
    )
    predictions_pdf = fit_offsets(ratings_df).predict(pairs_df).toPandas()
    expected = brute_force.compute_ridge_predictions(
        ratings_df.toPandas(), predictions_pdf, 5
    )
    assert np.abs(predictions_pdf.prediction - expected).max() < 0.0008


def test_hot_business_vector_matches_least_squares_over_all_its_ratings(
    spark, awkward_tables
):
    model = fit_factors(read_table(spark, awkward_tables, "ratings"), 3, 0.05)
    ratings_pdf = run_sql_to_pandas(ratings_sql.CURRENT_RATING_MATRIX, awkward_tables)
    raters_pdf = ratings_pdf[ratings_pdf.business_id == "hot"].merge(
        model.users.toPandas()
    )
    hot_row = model.businesses.where("business_id = 'hot'").first()
    design_matrix = np.stack(raters_pdf.vector)
    normal_matrix = design_matrix.T @ design_matrix + 0.05 * len(raters_pdf) * np.eye(3)
    expected = np.linalg.solve(
        normal_matrix,
        design_matrix.T @ (raters_pdf.stars - raters_pdf.offset - hot_row.offset),
    )
    assert len(raters_pdf) > 10 and hot_row.vector == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "fit",
    [
        lambda ratings: fit_factors(ratings, rank=2),
        lambda ratings: fit_autoencoder(ratings, AutoencoderSettings(size=4)),
    ],
    ids=["factors", "autoencoder"],
)
def test_latent_vectors_capture_preferences_that_offsets_cannot(spark, fit):
    # Two user groups prefer opposite halves of the businesses, so every mean is 3.
    ratings_df = spark.range(200 * 20).selectExpr(
        "id AS seq",
        "string(id div 20) AS user_id",
        "string(id % 20) AS business_id",
        "if(id div 20 % 2 = id % 2, 4D, 2D) AS stars",
        "pmod(hash(id), 5) = 0 AS held_out",
    )
    predictions_df = fit(ratings_df.where("NOT held_out")).predict(
        ratings_df.where("held_out")
    )
    assert (
        predictions_df.select(F.expr("sqrt(avg(pow(stars - prediction, 2)))")).first()[
            0
        ]
        < 0.5
    )
