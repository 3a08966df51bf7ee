-- Each doctor's panel, newest first.
SELECT a.doctor_id, coalesce(d.name, 'Unknown') AS doctor_name, a.appointment_id, a.user_id,
       p.name AS patient_name, a.appointment_date, a.appointment_time, a.status,
       coalesce(a.status = 'Pending', false) AS is_actionable,
       CASE WHEN a.status = 'Pending' THEN 'pending' WHEN a.status = 'Rejected' THEN 'rejected'
            ELSE 'approved' END AS status_class,
       row_number() OVER (PARTITION BY a.doctor_id ORDER BY a.appointment_date DESC NULLS LAST,
                          a.appointment_time DESC NULLS LAST, a.appointment_id) AS pos
FROM appointments a JOIN patients p USING (user_id) LEFT JOIN doctors d ON d.doctor_id = a.doctor_id
WHERE a.doctor_id IS NOT NULL
