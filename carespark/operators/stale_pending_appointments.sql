-- Pending appointments dated before 2026-07-01.
WITH d AS (
  SELECT appointment_id, doctor_id, user_id,
         CASE WHEN regexp_full_match(appointment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(appointment_date, '%Y-%m-%d')::DATE END AS appointment_day
  FROM appointments WHERE status = 'Pending'
)
SELECT appointment_id, doctor_id, user_id, appointment_day,
       CAST(DATE '2026-07-01' - appointment_day AS INTEGER) AS days_overdue
FROM d WHERE appointment_day < DATE '2026-07-01'
