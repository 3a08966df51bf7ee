-- Pairs of matched symptoms reported in the same request.
WITH {{triage_steps}}
SELECT a.symptom_id AS symptom_a, b.symptom_id AS symptom_b, count(DISTINCT a.request_id) AS requests
FROM m a JOIN m b ON a.request_id = b.request_id AND a.symptom_id < b.symptom_id
GROUP BY 1, 2
