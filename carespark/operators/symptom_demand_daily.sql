-- Requests that kept each symptom per day.
WITH {{triage_kept}}
SELECT CAST(ts AS DATE) AS day, symptom_id, any_value(symptom_name) AS symptom_name,
       count(DISTINCT request_id) AS requests
FROM kept_rows GROUP BY 1, 2
