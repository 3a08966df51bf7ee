-- Each patient's appointments, newest first.
SELECT a.user_id, a.appointment_id, d.name AS doctor_name, a.appointment_date, a.appointment_time,
       a.status, coalesce(a.reason, '') AS reason,
       row_number() OVER (PARTITION BY a.user_id ORDER BY a.appointment_date DESC NULLS LAST,
                          a.appointment_time DESC NULLS LAST, a.appointment_id) AS pos
FROM appointments a JOIN doctors d ON d.doctor_id = a.doctor_id
WHERE a.user_id IS NOT NULL
