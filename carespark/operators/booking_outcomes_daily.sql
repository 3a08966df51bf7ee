-- Daily booking outcomes.
WITH {{booking_steps}}
SELECT CAST(ts AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'booked') AS booked,
       count(*) FILTER (WHERE outcome = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE outcome = 'booked' AND doctor_id IS NULL) AS unreadable_doctor,
       count(*) FILTER (WHERE outcome = 'booked' AND doctor_id IS NOT NULL
                        AND doctor_id NOT IN (SELECT doctor_id FROM doctors)) AS unknown_doctor
FROM bv GROUP BY 1
