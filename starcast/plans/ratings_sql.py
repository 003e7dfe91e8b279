"""DuckDB reference queries that define the expected output of the rating aggregations."""

from starcast.plans.text_sql import latest_per_key_sql

NON_NULL_RATINGS = "(SELECT * FROM ratings WHERE stars IS NOT NULL)"
LATEST_RATINGS = latest_per_key_sql(NON_NULL_RATINGS, "user_id, business_id")

CURRENT_RATING_MATRIX = f"""
SELECT user_id, business_id, arg_max(stars, seq) AS stars, max(seq) AS last_seq,
       count(*) AS n_versions
FROM {NON_NULL_RATINGS} GROUP BY ALL"""

USER_MEAN_RATING = f"""
SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_rating FROM {NON_NULL_RATINGS} GROUP BY ALL"""

BUSINESS_MEAN_RATING = f"""
SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_rating FROM {NON_NULL_RATINGS} GROUP BY ALL"""

USER_RATING_VECTORS = f"""
SELECT user_id, count(*) AS n_businesses, list(business_id ORDER BY business_id) AS business_ids,
       list(stars ORDER BY business_id) AS stars
FROM {LATEST_RATINGS} GROUP BY user_id"""

USER_BUSINESS_SETS = f"""
SELECT user_id, chunk, count(*) AS n_businesses,
       list(business_id ORDER BY business_id) AS business_ids
FROM (SELECT *, (rank() OVER (PARTITION BY user_id ORDER BY business_id) - 1) // 1000 AS chunk
      FROM {LATEST_RATINGS})
GROUP BY user_id, chunk"""

BUSINESS_RATER_SETS = f"""
SELECT business_id, count(*) AS n_raters, list(user_id ORDER BY user_id) AS user_ids
FROM {LATEST_RATINGS} GROUP BY business_id"""

COLD_START_RATINGS = f"""
SELECT seq, user_id, business_id,
       u.n_ratings IS NOT NULL AS user_known, b.n_ratings IS NOT NULL AS business_known,
       CASE WHEN NOT business_known THEN 3 WHEN NOT user_known THEN b.mean_rating END
           AS user_cf_fallback,
       CASE WHEN NOT user_known THEN 3 WHEN NOT business_known THEN u.mean_rating END
           AS item_cf_fallback
FROM score_pairs
LEFT JOIN ({USER_MEAN_RATING}) u USING (user_id)
LEFT JOIN ({BUSINESS_MEAN_RATING}) b USING (business_id)"""
