-- The ten best-ranked doctors of every specialty.
WITH r AS (
  SELECT d.specialty_id, d.doctor_id, d.name, d.rating, d.experience,
         row_number() OVER (PARTITION BY d.specialty_id
                            ORDER BY d.rating DESC NULLS LAST, d.experience DESC NULLS LAST,
                                     d.doctor_id) AS pos
  FROM doctors d JOIN specialties s USING (specialty_id)
)
SELECT specialty_id, CAST(pos AS INTEGER) AS pos, doctor_id, name, rating, experience
FROM r WHERE pos <= 10
