-- Kept symptoms and how often their request found no doctor.
WITH {{triage_kept}}
SELECT symptom_id, count(DISTINCT request_id) AS kept_requests,
       count(DISTINCT CASE WHEN doctor_count = 0 THEN request_id END) AS unserved_requests,
       count(DISTINCT CASE WHEN doctor_count = 0 THEN request_id END)
         / count(DISTINCT request_id) AS unserved_share
FROM kept_rows GROUP BY symptom_id
