-- Triage of every symptom check, stated in plain SQL (DuckDB dialect) as an
-- independent statement of the rules in carespark.operators.triage.
WITH {{triage_steps}},
triaged AS (
  SELECT t.request_id, t.user_id,
       CASE WHEN t.blank THEN 'empty_input' WHEN len(t.toks) = 0 THEN 'no_tokens'
              WHEN mc.n IS NULL THEN 'no_match' ELSE 'ok' END AS outcome,
         summ.summary AS symptom_summary,
         CAST(coalesce(rem.n, 0) AS BIGINT) AS remedy_count,
         CAST(coalesce(doc.n, 0) AS BIGINT) AS doctor_count,
         coalesce(doc.n, 0) > 0 AS can_book
  FROM tok t
  LEFT JOIN mc USING (request_id)
  LEFT JOIN summ USING (request_id)
  LEFT JOIN rem USING (request_id)
  LEFT JOIN doc USING (request_id)
)
SELECT * FROM triaged
