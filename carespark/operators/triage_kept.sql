-- Kept symptoms of successful requests with the request's day, user and
-- doctor count; builds on the shared triage steps.
{{triage_steps}},
kept_rows AS (
  SELECT k.request_id, t.user_id, t.ts, k.symptom_id, k.symptom_name, k.pos,
         coalesce(doc.n, 0) AS doctor_count
  FROM kept k JOIN tok t USING (request_id) LEFT JOIN doc USING (request_id)
)
