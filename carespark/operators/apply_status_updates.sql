-- Appointment status after the last valid decision.
WITH u AS (
  SELECT DISTINCT request_id, doctor_id, form.appointment_id AS appointment_id, form.status AS status
  FROM web_requests WHERE route = 'update_status'
),
v AS (
  SELECT appointment_id, arg_max(status, request_id) AS status, max(request_id) AS last_update
  FROM u WHERE doctor_id IS NOT NULL AND appointment_id IS NOT NULL
           AND status IN ('Approved', 'Rejected')
  GROUP BY appointment_id
)
SELECT a.appointment_id, a.user_id, a.doctor_id, coalesce(v.status, a.status) AS status, v.last_update
FROM appointments a LEFT JOIN v USING (appointment_id)
