-- Doctors holding several live appointments in one slot.
SELECT doctor_id, appointment_date, appointment_time, count(*) AS appointments,
       list(appointment_id ORDER BY appointment_id) AS appointment_ids
FROM appointments
WHERE status IN ('Pending', 'Approved') AND doctor_id IS NOT NULL
  AND appointment_date <> '' AND appointment_time <> ''
GROUP BY ALL HAVING count(*) >= 2
