-- Appointment load per doctor.
SELECT d.doctor_id, count(a.appointment_id) AS appointments,
       count(*) FILTER (WHERE a.status = 'Pending') AS pending,
       count(*) FILTER (WHERE a.status = 'Approved') AS approved,
       count(*) FILTER (WHERE a.status = 'Rejected') AS rejected,
       count(a.appointment_id) - count(*) FILTER (WHERE a.status IN ('Pending', 'Approved', 'Rejected')) AS other,
       count(DISTINCT a.user_id) AS patients
FROM doctors d LEFT JOIN appointments a ON a.doctor_id = d.doctor_id GROUP BY d.doctor_id
