-- Health-history lines of successful symptom checks.
WITH {{triage_steps}}
SELECT t.user_id, summ.summary AS symptom_name,
       'Remedies: ' || CAST(coalesce(rem.n, 0) AS VARCHAR) || ' | Doctors: '
         || CAST(coalesce(doc.n, 0) AS VARCHAR) AS remedy_suggested,
       CAST(t.ts AS DATE) AS date_recorded
FROM tok t JOIN mc USING (request_id) LEFT JOIN summ USING (request_id)
LEFT JOIN rem USING (request_id) LEFT JOIN doc USING (request_id)
