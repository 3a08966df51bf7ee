-- Requests, copies and quarantined posts per route.
WITH r AS (
  SELECT route, request_id, count(*) AS n,
       max(CASE WHEN (route IN ('book_appointment', 'upload_record', 'view_record', 'download_record',
                                'delete_record') AND user_id IS NULL)
                  OR (route IN ('update_status', 'update_profile') AND doctor_id IS NULL)
                THEN 1 ELSE 0 END) AS q
  FROM web_requests GROUP BY route, request_id
)
SELECT route, count(*) AS requests, sum(n) - count(*) AS repeated_rows, sum(q) AS quarantined,
       count(*) - sum(q) AS loaded
FROM r GROUP BY route
