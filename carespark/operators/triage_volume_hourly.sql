-- Hourly symptom checks by outcome, with the busiest account's share.
WITH {{triage_steps}},
o AS (
  SELECT t.request_id, t.user_id, date_trunc('hour', t.ts) AS hour,
         CASE WHEN t.blank THEN 'empty_input' WHEN len(t.toks) = 0 THEN 'no_tokens'
              WHEN mc.n IS NULL THEN 'no_match' ELSE 'ok' END AS outcome
  FROM tok t LEFT JOIN mc USING (request_id)
),
hot AS (
  SELECT user_id FROM o WHERE user_id IS NOT NULL GROUP BY user_id
  ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT hour, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'empty_input') AS empty_input,
       count(*) FILTER (WHERE outcome = 'no_tokens') AS no_tokens,
       count(*) FILTER (WHERE outcome = 'no_match') AS no_match,
       count(*) FILTER (WHERE user_id = (SELECT user_id FROM hot)) / count(*) AS hot_share
FROM o GROUP BY hour
