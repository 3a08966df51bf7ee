-- The twenty accounts with the most distinct symptom checks.
WITH req AS (SELECT DISTINCT request_id, user_id, ts FROM symptom_requests),
u AS (
  SELECT user_id, count(*) AS requests, count(DISTINCT CAST(ts AS DATE)) AS days_active
  FROM req WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id) AS INTEGER) AS rank, user_id,
       requests, requests / (SELECT count(*) FROM req) AS share, days_active
FROM u ORDER BY requests DESC, user_id LIMIT 20
