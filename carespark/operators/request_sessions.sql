-- Visits separated by more than 30 minutes without requests.
WITH r AS (
  SELECT DISTINCT request_id, ts, route,
         CASE WHEN user_id IS NOT NULL THEN 'patient' WHEN doctor_id IS NOT NULL THEN 'doctor' END AS actor_kind,
         coalesce(user_id, doctor_id) AS actor_id
  FROM web_requests
),
f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM r WHERE actor_kind IS NOT NULL
  WINDOW w AS (PARTITION BY actor_kind, actor_id ORDER BY ts, request_id)
),
g AS (
  SELECT *, sum(s) OVER (PARTITION BY actor_kind, actor_id ORDER BY ts, request_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f
)
SELECT actor_kind, actor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT route) AS routes
FROM g GROUP BY actor_kind, actor_id, sid
