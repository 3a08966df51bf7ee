-- Decisions posted per signed-in doctor.
WITH u AS (
  SELECT DISTINCT request_id, doctor_id, form.appointment_id AS appointment_id, form.status AS status
  FROM web_requests WHERE route = 'update_status' AND doctor_id IS NOT NULL
),
j AS (
  SELECT u.*, a.appointment_id IS NOT NULL AS exists_, a.doctor_id AS owner,
         u.appointment_id IS NOT NULL AND u.status IN ('Approved', 'Rejected') AS valid
  FROM u LEFT JOIN appointments a ON a.appointment_id = u.appointment_id
)
SELECT doctor_id, count(*) AS posted,
       count(*) FILTER (WHERE status = 'Approved') AS approved,
       count(*) FILTER (WHERE status = 'Rejected') AS rejected,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Approved', 'Rejected')) AS invalid,
       CASE WHEN count(*) FILTER (WHERE valid AND exists_) > 0 THEN
         count(*) FILTER (WHERE valid AND exists_ AND owner = doctor_id)
           / count(*) FILTER (WHERE valid AND exists_) END AS own_share
FROM j GROUP BY doctor_id
