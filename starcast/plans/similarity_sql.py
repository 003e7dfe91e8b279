"""DuckDB reference queries for the similarity jobs, using brute-force pairwise comparison."""

from starcast.operators.rater_classes import POPULAR_RATERS
from starcast.plans.filtering_sql import PEARSON
from starcast.plans.ratings_sql import LATEST_RATINGS
from starcast.plans.text_sql import latest_per_key_sql


def build_correlation_sql(
    entity: str, pivot: str, ratings: str = LATEST_RATINGS
) -> str:
    """Build SQL that correlates distinct entities with at least two common pivots.

    Each pair appears in both orders, as ``(a, b)`` and ``(b, a)``.
    """
    return f"""(
WITH cells AS {ratings}
SELECT x.{entity} AS a, y.{entity} AS b, count(*) AS n_common, {PEARSON} AS weight
FROM cells x JOIN cells y ON x.{pivot} = y.{pivot} AND x.{entity} <> y.{entity}
GROUP BY a, b HAVING count(*) >= 2)"""


def _build_top_similar_sql(entity: str, pivot: str) -> str:
    return f"""
SELECT a AS {entity},
       CAST(row_number() OVER (PARTITION BY a ORDER BY round(weight, 9) DESC, n_common DESC, b)
            AS INTEGER) AS list_rank,
       b AS similar_id, n_common, weight
FROM {build_correlation_sql(entity, pivot)} WHERE round(weight, 9) > 0 QUALIFY list_rank <= 10"""


BUSINESS_PEARSON_MATRIX = f"""
SELECT a AS business_a, b AS business_b, n_common, weight
FROM {build_correlation_sql("business_id", "user_id")} WHERE a < b"""

USER_TASTE_CLASSES = f"""
WITH popular AS (
    SELECT * FROM {LATEST_RATINGS} QUALIFY count(*) OVER (PARTITION BY business_id) >= {POPULAR_RATERS}),
tastes AS (SELECT user_id, list((business_id, stars) ORDER BY business_id) AS taste
           FROM popular GROUP BY user_id)
SELECT user_id, min(user_id) OVER same AS class_id, count(*) OVER same AS n_users,
       len(taste) AS n_businesses
FROM tastes WINDOW same AS (PARTITION BY taste)"""

SIMILAR_BUSINESSES_TOP10 = _build_top_similar_sql("business_id", "user_id")

SIMILAR_USERS_TOP10 = _build_top_similar_sql("user_id", "business_id")

RECOMMEND_ITEM_CF_TOP10 = f"""
WITH scored AS (
    SELECT user_id, similar_id AS business_id, count(*) AS n_sources,
           sum(weight * stars) / sum(weight) AS prediction
    FROM {LATEST_RATINGS} JOIN ({SIMILAR_BUSINESSES_TOP10}) USING (business_id)
    GROUP BY user_id, similar_id)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id
            ORDER BY round(prediction, 9) DESC, n_sources DESC, business_id) AS INTEGER)
           AS list_rank,
       business_id, n_sources, prediction
FROM scored ANTI JOIN {LATEST_RATINGS} USING (user_id, business_id) QUALIFY list_rank <= 10"""

OVERLAPPING_BUSINESSES = f"""
WITH sizes AS (SELECT business_id, count(*) AS n FROM {LATEST_RATINGS} GROUP BY business_id)
SELECT business_a, business_b, n_common, n_common / (x.n + y.n - n_common) AS jaccard
FROM ({BUSINESS_PEARSON_MATRIX})
JOIN sizes x ON x.business_id = business_a
JOIN sizes y ON y.business_id = business_b
WHERE jaccard >= 0.5"""

RECOMMENDATION_HIT_RATES = f"""
WITH rated AS {LATEST_RATINGS},
likes AS (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS n_liked
    FROM {latest_per_key_sql("(FROM score_pairs WHERE stars IS NOT NULL)", "user_id, business_id")}
    SEMI JOIN rated r USING (user_id) ANTI JOIN rated USING (user_id, business_id)
    WHERE stars >= 4),
unrated AS (
    FROM (FROM (SELECT DISTINCT user_id FROM rated),
               (SELECT business_id, count(*) AS n FROM rated GROUP BY ALL))
    ANTI JOIN rated USING (user_id, business_id)),
lists AS (
    SELECT 'item_cf' AS maker, user_id, business_id, list_rank FROM ({RECOMMEND_ITEM_CF_TOP10})
    UNION ALL
    SELECT 'popular', user_id, business_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, business_id) AS place
    FROM unrated QUALIFY place <= 10)
SELECT recommender, list_size, n_users, count(n_liked) AS n_hits,
       count(DISTINCT user_id) FILTER (n_liked > 0) / nullif(n_users, 0) AS hit_rate,
       coalesce(sum(1 / n_liked), 0) / nullif(n_users, 0) AS mean_recall,
       count(DISTINCT business_id) AS n_covered
FROM (FROM (VALUES ('item_cf'), ('popular')) a(recommender), (VALUES (1), (5), (10)) b(list_size),
           (SELECT count(DISTINCT user_id) AS n_users FROM likes))
LEFT JOIN (FROM lists LEFT JOIN likes USING (user_id, business_id))
    ON maker = recommender AND list_rank <= list_size
GROUP BY recommender, list_size, n_users"""
