"""DuckDB reference queries for the collaborative filtering evaluation jobs."""

from starcast.plans.filtering_sql import scored_pairs_sql
from starcast.plans.ratings_sql import (
    BUSINESS_MEAN_RATING,
    LATEST_RATINGS,
    USER_MEAN_RATING,
)
from starcast.plans.text_sql import latest_per_key_sql

_AXES = {"cf_user": ("user_id", "business_id"), "cf_item": ("business_id", "user_id")}
_LABELLED = "(SELECT * FROM score_pairs WHERE stars IS NOT NULL)"
_METRICS = """count(*) AS n_labelled, avg(pow(stars - prediction, 2)) AS mse,
    sqrt(avg(pow(stars - prediction, 2))) AS rmse"""


def _scored_pairs_sql(predictor: str = "cf_user", k: int = 10) -> str:
    return f"({scored_pairs_sql(*_AXES[predictor], k, pairs=_LABELLED)})"


def error_bins_sql(predictor: str = "cf_user") -> str:
    """Build SQL for the predictor's error count and sum of squared errors in all five bins."""
    return f"""(
SELECT error_bin, count(e) AS n_errors, sum(e * e) AS squared
FROM (SELECT unnest(range(5))::INTEGER AS error_bin)
LEFT JOIN (SELECT round(abs(stars - prediction), 9) AS e FROM {_scored_pairs_sql(predictor)})
       ON error_bin = least(floor(e), 4)
GROUP BY error_bin)"""


def _count_band_sql(count_col: str) -> str:
    return f"""CASE WHEN {count_col} >= 100 THEN 100 WHEN {count_col} >= 20 THEN 20
        WHEN {count_col} >= 5 THEN 5 WHEN {count_col} >= 1 THEN 1 ELSE 0 END"""


def _fold_metrics_sql(fold: int) -> str:
    test_sql, train_sql = (
        f"(SELECT * FROM {LATEST_RATINGS} WHERE (seq % 5 + 5) % 5 {op} {fold})"
        for op in ("=", "<>")
    )
    return f"""
SELECT {fold} AS fold, count(*) AS n_ratings, count(*) FILTER (cold) AS n_cold,
       sqrt(avg(pow(stars - prediction, 2))) AS rmse
FROM (SELECT *, user_id NOT IN (SELECT user_id FROM {train_sql})
                OR business_id NOT IN (SELECT business_id FROM {train_sql}) AS cold
      FROM ({scored_pairs_sql(ratings=train_sql, pairs=test_sql)}))"""


_WITH_MEANS = f"""(
SELECT s.*, u.n_ratings AS user_n, b.n_ratings AS business_n,
       coalesce(u.mean_rating, 3) AS user_mean, coalesce(b.mean_rating, 3) AS business_mean
FROM {_scored_pairs_sql()} s
LEFT JOIN ({USER_MEAN_RATING}) u USING (user_id)
LEFT JOIN ({BUSINESS_MEAN_RATING}) b USING (business_id))"""

CF_ABSOLUTE_ERRORS = f"SELECT *, round(abs(stars - prediction), 9) AS abs_error FROM {_scored_pairs_sql()}"

CF_ERROR_HISTOGRAM = " UNION ALL ".join(
    f"SELECT '{name}' AS predictor, error_bin, n_errors FROM {error_bins_sql(name)}"
    for name in _AXES
)

PREDICTOR_COMPARISON = f"WITH by_user AS {_WITH_MEANS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS predictor, {_METRICS}, avg(abs(stars - prediction)) AS mae
        FROM (SELECT stars, {prediction} AS prediction FROM {relation})"""
    for name, prediction, relation in (
        ("global_mean", "(SELECT coalesce(avg(r.stars), 3) FROM ratings r)", "by_user"),
        ("user_mean", "user_mean", "by_user"),
        ("business_mean", "business_mean", "by_user"),
        ("cf_user", "prediction", "by_user"),
        ("cf_item", "prediction", _scored_pairs_sql("cf_item")),
        ("blend", "0.06 * prediction + 0.94 * business_mean", "by_user"),
    )
)

NEIGHBOUR_COUNT_SWEEP = " UNION ALL ".join(
    f"SELECT '{name}' AS predictor, {k} AS n_neighbours, {_METRICS} FROM {_scored_pairs_sql(name, k)}"
    for name in _AXES
    for k in (1, 2, 5, 10, 20, 50)
)

ERROR_BY_HISTORY = f"""
SELECT {_count_band_sql("user_n")} AS user_band, {_count_band_sql("business_n")} AS business_band,
       count(*) AS n_labelled, sqrt(avg(pow(stars - prediction, 2))) AS rmse,
       avg(prediction - stars) AS mean_error
FROM {_WITH_MEANS} GROUP BY ALL"""

WORST_PREDICTED_BUSINESSES = f"""
SELECT row_number() OVER (ORDER BY round(squared_error, 6) DESC, business_id)::INTEGER
           AS error_rank,
       *, squared_error / nullif(sum(squared_error) OVER (), 0) AS error_share
FROM (SELECT business_id, count(*) AS n_labelled, sum(pow(stars - prediction, 2)) AS squared_error
      FROM {_scored_pairs_sql()} GROUP BY business_id)
QUALIFY error_rank <= 100"""

CF_RANKING_QUALITY = f"""
SELECT user_id, count(*) AS n_businesses,
       sum(stars / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / nullif(sum(stars / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
FROM (SELECT *,
          row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, business_id)
              AS place,
          row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS ideal
      FROM {latest_per_key_sql(_scored_pairs_sql(), "user_id, business_id")})
GROUP BY user_id HAVING count(*) >= 2"""

CF_CROSS_VALIDATION = " UNION ALL ".join(_fold_metrics_sql(fold) for fold in range(5))
