-- Patients keeping the same symptom on three or more days.
WITH {{triage_kept}}
SELECT user_id, symptom_id, count(DISTINCT CAST(ts AS DATE)) AS days,
       min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
       count(DISTINCT request_id) AS requests
FROM kept_rows WHERE user_id IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT CAST(ts AS DATE)) >= 3
