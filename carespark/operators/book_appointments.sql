-- Booking outcomes with the appointment rows they append.
WITH {{booking_steps}}
SELECT request_id, outcome,
       CASE WHEN outcome = 'booked' THEN (SELECT coalesce(max(appointment_id), 0) FROM appointments)
         + row_number() OVER (PARTITION BY outcome = 'booked' ORDER BY request_id) END AS appointment_id,
       CASE WHEN outcome = 'booked' THEN user_id END AS user_id,
       CASE WHEN outcome = 'booked' THEN doctor_id END AS doctor_id,
       CASE WHEN outcome = 'booked' THEN appointment_date END AS appointment_date,
       CASE WHEN outcome = 'booked' THEN appointment_time END AS appointment_time,
       CASE WHEN outcome = 'booked' THEN 'Pending' END AS status,
       CASE WHEN outcome = 'booked' THEN reason END AS reason
FROM bv
