"""DuckDB reference queries for the output of the streaming jobs after all rows are processed.

Streaming jobs whose final output matches a batch job are checked against that job's query.
"""

from starcast.plans.evaluation_sql import error_bins_sql
from starcast.plans.features_sql import distinct_business_ids_sql, with_visits
from starcast.plans.ingest_sql import JSON_RECORDS
from starcast.plans.text_sql import day

VISIT_FEATURES = f"SELECT * FROM {with_visits(distinct_business_ids_sql('checkins', 'tips', 'photos'))}"

MONTHLY_REVIEWS = f"""
SELECT business_id, date_trunc('month', {day("review_date")})::DATE AS review_month,
       count(*) AS n_reviews, avg(stars) AS mean_stars
FROM (SELECT DISTINCT review_id, business_id, review_date, stars FROM reviews)
WHERE review_month IS NOT NULL GROUP BY ALL"""

JSON_FEED_COUNTS = f"""
SELECT feed, count(id) AS n_accepted, count(DISTINCT id) AS n_ids,
       count(*) - count(id) AS n_quarantined
FROM (SELECT feed,
             if(feed IN ('user', 'business', 'review', 'checkin', 'tip', 'photo'), id, NULL) AS id
      FROM {JSON_RECORDS})
GROUP BY feed"""

ERROR_REPORT = f"""
SELECT error_bin, n_errors, (sum(n_errors) OVER ())::BIGINT AS n_labelled,
       sqrt(sum(squared) OVER () / sum(n_errors) OVER ()) AS rmse
FROM {error_bins_sql()}"""
