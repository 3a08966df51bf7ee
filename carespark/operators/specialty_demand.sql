-- Requests needing each specialty against its doctors.
WITH {{triage_steps}},
need AS (SELECT specialty_id, count(DISTINCT request_id) AS n FROM spec GROUP BY specialty_id),
docs AS (SELECT specialty_id, count(*) AS n FROM doctors GROUP BY specialty_id)
SELECT s.specialty_id, s.specialty_name, CAST(coalesce(need.n, 0) AS BIGINT) AS requests,
       CAST(coalesce(docs.n, 0) AS BIGINT) AS doctors,
       CASE WHEN coalesce(docs.n, 0) > 0 THEN coalesce(need.n, 0) / docs.n END AS requests_per_doctor
FROM specialties s LEFT JOIN need USING (specialty_id) LEFT JOIN docs USING (specialty_id)
