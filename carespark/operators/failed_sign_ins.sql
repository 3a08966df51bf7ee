-- Sign-ins naming a stored email with a wrong credential.
WITH {{ws}},
att AS (
  SELECT DISTINCT request_id, ts, route, coalesce(trim(form.email, ws.w), '') AS email,
         coalesce(trim(form.credential, ws.w), '') AS credential
  FROM web_requests, ws WHERE route IN ('patient_auth', 'doctor_auth')
),
acc AS (
  SELECT 'patient_auth' AS route, email, credential FROM patients
  UNION ALL SELECT 'doctor_auth', email, credential FROM doctors
)
SELECT CASE WHEN route = 'patient_auth' THEN 'patient' ELSE 'doctor' END AS account_kind,
       email, CAST(ts AS DATE) AS day, count(*) AS failures
FROM att a
WHERE EXISTS (SELECT 1 FROM acc WHERE acc.route = a.route AND acc.email = a.email)
  AND NOT EXISTS (SELECT 1 FROM acc WHERE acc.route = a.route AND acc.email = a.email
                  AND acc.credential = a.credential)
GROUP BY ALL
