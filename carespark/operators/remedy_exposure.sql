-- Successful requests per distinct remedy content.
WITH {{triage_steps}},
rr AS (
  SELECT DISTINCT k.request_id, r.rec_name, r.rec_type, r.instructions, r.disclaimer
  FROM kept k JOIN symptom_remedies sr ON sr.symptom_id = k.symptom_id
  JOIN remedies r ON r.rec_id = sr.rec_id
)
SELECT rec_name, rec_type, instructions, disclaimer, count(*) AS requests
FROM rr GROUP BY ALL
