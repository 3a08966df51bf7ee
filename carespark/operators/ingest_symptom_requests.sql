-- The clean symptom-check table, one row per request.
SELECT DISTINCT request_id, user_id, symptoms_input, ts, CAST(ts AS DATE) AS request_date
FROM symptom_requests
