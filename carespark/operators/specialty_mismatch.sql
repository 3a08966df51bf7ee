-- Doctors whose specialty text disagrees with their specialty id.
WITH {{ws}},
d AS (
  SELECT d.doctor_id, d.specialty_id, d.specialty AS specialty_text, s.specialty_name,
         trim(d.specialty, ws.w) AS t
  FROM doctors d LEFT JOIN specialties s USING (specialty_id), ws
)
SELECT doctor_id, specialty_id, specialty_text, specialty_name,
       CASE WHEN specialty_name IS NULL THEN 'unknown_specialty'
            WHEN coalesce(t, '') = '' THEN 'missing_text' ELSE 'different_text' END AS reason
FROM d WHERE specialty_name IS NULL OR coalesce(t, '') = '' OR t <> specialty_name
