"""DuckDB reference queries for the input and feature reports that have exact results."""

from starcast.plans.features_sql import FEATURE_NAMES, unpivot_features_sql
from starcast.plans.ratings_sql import NON_NULL_RATINGS


def _build_orphan_count_sql(table: str, key: str, profile_table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS id_column, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, count(*) FILTER (orphan) AS n_orphan_rows,
       count(DISTINCT id) FILTER (orphan) AS n_orphan_ids
FROM (SELECT {key} AS id, {key} NOT IN (SELECT {key} FROM {profile_table}) AS orphan FROM {table})"""


INPUT_INTEGRITY_REPORT = " UNION ALL ".join(
    [
        _build_orphan_count_sql(table, "user_id", "user_profiles")
        for table in ("ratings", "score_pairs")
    ]
    + [
        _build_orphan_count_sql(table, "business_id", "businesses")
        for table in ("ratings", "score_pairs", "reviews", "checkins", "tips", "photos")
    ]
)

HEAVY_BUSINESSES = """
SELECT business_id, count(*) AS n_reviews, (SELECT count(*) FROM reviews) AS n_total
FROM reviews GROUP BY business_id HAVING count(*) * 2000 >= (SELECT count(*) FROM reviews)"""

FEATURE_DRIFT_REPORT = f"""
WITH training AS (
    SELECT feature, 1 - count(x) / count(*) AS train_null_share, avg(x::DOUBLE) AS train_mean,
           min(x) AS low, max(x) AS high
    FROM {unpivot_features_sql(NON_NULL_RATINGS)} GROUP BY feature)
SELECT feature, train_null_share, 1 - count(x) / nullif(count(one), 0) AS score_null_share,
       train_mean, avg(x::DOUBLE) AS score_mean,
       count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM {FEATURE_NAMES}
LEFT JOIN training USING (feature)
LEFT JOIN {unpivot_features_sql("score_pairs")} USING (feature)
GROUP BY feature, train_null_share, train_mean"""

FEATURE_LABEL_CORRELATION = f"""
SELECT feature, count(x) AS n_values,
       CASE WHEN min(x) < max(x) AND min(stars) < max(stars)
            THEN corr(x::DOUBLE, stars::DOUBLE) END AS correlation
FROM {FEATURE_NAMES}
LEFT JOIN (SELECT * FROM {unpivot_features_sql(NON_NULL_RATINGS)} WHERE x IS NOT NULL) USING (feature)
GROUP BY feature"""
