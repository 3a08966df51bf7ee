-- The first five ranked doctors of each successful symptom check.
WITH {{triage_steps}},
rd AS (
  SELECT spec.request_id, d.doctor_id, d.name, d.rating, d.experience, d.specialty_id,
         row_number() OVER (PARTITION BY spec.request_id
                            ORDER BY d.rating DESC NULLS LAST, d.experience DESC NULLS LAST,
                                     d.doctor_id) AS pos
  FROM spec JOIN doctors d ON d.specialty_id = spec.specialty_id
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, doctor_id, name, rating, experience, specialty_id
FROM rd WHERE pos <= 5
