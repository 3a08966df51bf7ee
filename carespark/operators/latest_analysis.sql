-- Each user's most recent successful symptom check.
WITH {{triage_steps}},
okr AS (
  SELECT t.user_id, t.request_id, summ.summary, coalesce(rem.n, 0) AS rc, coalesce(doc.n, 0) AS dc,
         row_number() OVER (PARTITION BY t.user_id ORDER BY t.request_id DESC) AS rn
  FROM tok t JOIN mc USING (request_id) LEFT JOIN summ USING (request_id)
  LEFT JOIN rem USING (request_id) LEFT JOIN doc USING (request_id)
  WHERE t.user_id IS NOT NULL
)
SELECT user_id, request_id, summary AS symptom_summary, CAST(rc AS BIGINT) AS remedy_count,
       CAST(dc AS BIGINT) AS doctor_count
FROM okr WHERE rn = 1
