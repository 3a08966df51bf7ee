-- Doctors after their last profile edit.
WITH {{ws}},
e AS (
  SELECT DISTINCT request_id, doctor_id, form FROM web_requests
  WHERE route = 'update_profile' AND doctor_id IS NOT NULL
),
last AS (
  SELECT doctor_id, arg_max(request_id, request_id) AS last_edit,
         arg_max(coalesce(trim(form.name, ws.w), ''), request_id) AS name,
         arg_max(coalesce(trim(form.specialty, ws.w), ''), request_id) AS specialty,
         arg_max(coalesce(trim(form.biography, ws.w), ''), request_id) AS biography
  FROM e, ws GROUP BY doctor_id
)
SELECT d.doctor_id, d.specialty_id,
       CASE WHEN l.last_edit IS NULL THEN d.name ELSE l.name END AS name,
       CASE WHEN l.last_edit IS NULL THEN d.specialty ELSE l.specialty END AS specialty,
       CASE WHEN l.last_edit IS NULL THEN d.biography ELSE l.biography END AS biography,
       l.last_edit
FROM doctors d LEFT JOIN last l USING (doctor_id)
