-- Weekly kept-symptom demand against the previous week.
WITH {{triage_kept}},
wk AS (
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week, symptom_id, count(DISTINCT request_id) AS n
  FROM kept_rows GROUP BY 1, 2
)
SELECT a.week, a.symptom_id, a.n AS requests, coalesce(b.n, 0) AS prev_requests,
       CASE WHEN coalesce(b.n, 0) > 0 THEN (a.n - b.n) / b.n END AS growth
FROM wk a LEFT JOIN wk b ON b.symptom_id = a.symptom_id AND b.week = a.week - INTERVAL 7 DAY
