"""DuckDB reference queries for collaborative filtering, scoring every candidate by brute force."""

from starcast.plans.text_sql import latest_per_key_sql

PEARSON = """CASE WHEN min(x.stars) = max(x.stars) OR min(y.stars) = max(y.stars) THEN 0
    ELSE (count(*) * sum(x.stars * y.stars) - sum(x.stars) * sum(y.stars))
         / sqrt(count(*) * sum(x.stars * x.stars) - sum(x.stars) * sum(x.stars))
         / sqrt(count(*) * sum(y.stars * y.stars) - sum(y.stars) * sum(y.stars)) END"""


def _common_ctes_sql(
    entity_col: str,
    pivot_col: str,
    ratings: str = "ratings",
    pairs: str = "score_pairs",
) -> str:
    return f"""
WITH rated AS (
    SELECT seq, {entity_col} AS e, {pivot_col} AS p, stars FROM {ratings} WHERE stars IS NOT NULL),
cells AS {latest_per_key_sql("rated", "e, p")},
means AS (SELECT e, avg(stars) AS mean FROM rated GROUP BY e),
asked AS (SELECT *, {entity_col} AS e, {pivot_col} AS p FROM {pairs}),
candidates AS (
    SELECT r.e, r.p, c.e AS j, c.stars
    FROM (SELECT DISTINCT e, p FROM asked SEMI JOIN means USING (e)) r JOIN cells c USING (p)),
shared AS (
    SELECT x.e, y.e AS j, count(*) AS n, {PEARSON} AS pearson
    FROM cells x JOIN cells y USING (p) GROUP BY x.e, y.e),
weighted AS (
    SELECT c.*, coalesce(s.n, 0) AS n_common,
           CASE WHEN s.n >= 2 THEN s.pearson ELSE (5 - abs(own.mean - other.mean)) / 5 END AS weight
    FROM candidates c
    JOIN means own ON own.e = c.e
    JOIN means other ON other.e = c.j
    LEFT JOIN shared s ON s.e = c.e AND s.j = c.j),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY e, p ORDER BY round(weight, 9) DESC, j) AS place
    FROM weighted)"""


def scored_pairs_sql(
    entity_col: str = "user_id",
    pivot_col: str = "business_id",
    k: int = 10,
    ratings: str = "ratings",
    pairs: str = "score_pairs",
) -> str:
    """Build SQL that adds to ``pairs`` a ``prediction`` from the entity's top ``k`` neighbours."""
    return f"""{_common_ctes_sql(entity_col, pivot_col, ratings, pairs)}
SELECT asked.* EXCLUDE (e, p),
       coalesce(CASE WHEN means.mean IS NULL THEN pivot_mean ELSE estimate END, 3) AS prediction
FROM asked
LEFT JOIN means USING (e)
LEFT JOIN (SELECT p, avg(stars) AS pivot_mean FROM rated GROUP BY p) USING (p)
LEFT JOIN (SELECT e, p, sum(weight * stars) / nullif(sum(abs(weight)), 0) AS estimate
           FROM ranked WHERE place <= {k} GROUP BY e, p) USING (e, p)"""


_USER_CTES = _common_ctes_sql("user_id", "business_id")

CF_PREDICT_USER = f"SELECT * EXCLUDE (stars) FROM ({scored_pairs_sql()})"

CF_PREDICT_ITEM = (
    f"SELECT * EXCLUDE (stars) FROM ({scored_pairs_sql('business_id', 'user_id')})"
)

PREDICTION_FILE_EXPORT = (
    f"SELECT user_id, business_id, prediction FROM ({scored_pairs_sql()})"
)

NEIGHBOUR_CANDIDATES = f"""{_USER_CTES}
SELECT e AS user_id, p AS business_id, j AS neighbour_id, stars FROM candidates"""

USER_PAIR_WEIGHTS = f"""{_USER_CTES}
SELECT least(e, j) AS user_a, greatest(e, j) AS user_b, n_common,
       CASE WHEN n_common >= 2 THEN 'pearson' ELSE 'mean_gap' END AS weight_kind,
       max(weight) AS weight
FROM weighted GROUP BY ALL"""

TOP_USER_NEIGHBOURS = f"""{_USER_CTES}
SELECT e AS user_id, p AS business_id, CAST(place AS INTEGER) AS neighbour_rank,
       j AS neighbour_id, weight, stars
FROM ranked WHERE place <= 10"""

NEIGHBOUR_CO_RATINGS = f"""{_USER_CTES}
SELECT n.e AS user_id, n.j AS neighbour_id, x.p AS business_id, x.stars AS user_stars,
       y.stars AS neighbour_stars
FROM (SELECT DISTINCT e, j FROM ranked WHERE place <= 10) n
JOIN cells x ON x.e = n.e
JOIN cells y ON y.e = n.j AND y.p = x.p"""

NEIGHBOUR_SHARED_RATINGS = f"""
SELECT user_id, neighbour_id, coalesce(n, 0) AS n_common, coalesce(ids, []) AS business_ids,
       coalesce(own, []) AS user_stars, coalesce(other, []) AS neighbour_stars
FROM (SELECT DISTINCT user_id, neighbour_id FROM ({TOP_USER_NEIGHBOURS}))
LEFT JOIN (
    SELECT user_id, neighbour_id, count(*) AS n, list(business_id ORDER BY business_id) AS ids,
           list(user_stars ORDER BY business_id) AS own,
           list(neighbour_stars ORDER BY business_id) AS other
    FROM ({NEIGHBOUR_CO_RATINGS}) GROUP BY user_id, neighbour_id) USING (user_id, neighbour_id)"""
