-- Validated booking posts, one per request.
{{ws}},
bk AS (
  SELECT DISTINCT request_id, ts, user_id, form FROM web_requests WHERE route = 'book_appointment'
),
bv AS (
  SELECT request_id, ts, user_id,
         CASE WHEN coalesce(form.doctor_id, '') = '' OR coalesce(form.appointment_date, '') = ''
                OR coalesce(form.appointment_time, '') = '' THEN 'missing_field' ELSE 'booked' END AS outcome,
         CASE WHEN regexp_full_match(trim(form.doctor_id, ws.w), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(form.doctor_id, ws.w) AS BIGINT) END AS doctor_id,
         form.appointment_date AS appointment_date, form.appointment_time AS appointment_time,
         coalesce(trim(form.reason, ws.w), '') AS reason
  FROM bk, ws
)
