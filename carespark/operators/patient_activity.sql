-- Activity summary per patient.
WITH s AS (SELECT DISTINCT request_id, user_id, ts FROM symptom_requests),
w AS (SELECT DISTINCT request_id, user_id, ts, route FROM web_requests
      WHERE route IN ('book_appointment', 'upload_record', 'chat')),
e AS (
  SELECT user_id, ts, 'symptom_checks' AS k FROM s
  UNION ALL SELECT user_id, ts, CASE route WHEN 'book_appointment' THEN 'bookings'
                                          WHEN 'upload_record' THEN 'uploads' ELSE 'chats' END FROM w
)
SELECT p.user_id, count(*) FILTER (WHERE k = 'symptom_checks') AS symptom_checks,
       count(*) FILTER (WHERE k = 'bookings') AS bookings,
       count(*) FILTER (WHERE k = 'uploads') AS uploads,
       count(*) FILTER (WHERE k = 'chats') AS chats, min(e.ts) AS first_seen, max(e.ts) AS last_seen
FROM patients p LEFT JOIN e USING (user_id) GROUP BY p.user_id
