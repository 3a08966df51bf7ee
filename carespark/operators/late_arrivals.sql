-- Symptom checks stamped earlier than a request that arrived before them.
WITH req AS (SELECT DISTINCT request_id, ts FROM symptom_requests),
p AS (
  SELECT request_id, ts, max(ts) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING) AS max_prior_ts
  FROM req
)
SELECT request_id, ts, max_prior_ts,
       (epoch_us(max_prior_ts) - epoch_us(ts)) // 1000000 AS lateness_seconds
FROM p WHERE ts < max_prior_ts
