-- Patient emails equal after stripping and lower-casing.
WITH {{ws}}
SELECT lower(trim(email, ws.w)) AS normalized_email, count(*) AS accounts,
       list(user_id ORDER BY user_id) AS user_ids, count(DISTINCT email) AS variants
FROM patients, ws WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
