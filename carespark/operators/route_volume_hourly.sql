-- Hourly requests and signed-in people per route.
WITH r AS (SELECT DISTINCT request_id, ts, route, user_id, doctor_id FROM web_requests),
a AS (
  SELECT date_trunc('hour', ts) AS hour, route, 'p' AS k, user_id AS i FROM r WHERE user_id IS NOT NULL
  UNION SELECT date_trunc('hour', ts), route, 'd', doctor_id FROM r WHERE doctor_id IS NOT NULL
)
SELECT q.hour, q.route, q.requests, coalesce(x.actors, 0) AS actors
FROM (SELECT date_trunc('hour', ts) AS hour, route, count(*) AS requests FROM r GROUP BY 1, 2) q
LEFT JOIN (SELECT hour, route, count(*) AS actors FROM a GROUP BY 1, 2) x USING (hour, route)
