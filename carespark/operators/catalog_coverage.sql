-- Remedies, specialties and doctors each catalog symptom reaches.
WITH rem AS (
  SELECT symptom_id, count(*) AS n FROM (
    SELECT DISTINCT sr.symptom_id, r.rec_name, r.rec_type, r.instructions, r.disclaimer
    FROM symptom_remedies sr JOIN remedies r USING (rec_id)) GROUP BY symptom_id
),
sp AS (
  SELECT DISTINCT ss.symptom_id, s.specialty_id
  FROM symptom_specialties ss JOIN specialties s USING (specialty_id)
),
spc AS (SELECT symptom_id, count(*) AS n FROM sp GROUP BY symptom_id),
dc AS (SELECT sp.symptom_id, count(*) AS n FROM sp JOIN doctors d USING (specialty_id) GROUP BY 1)
SELECT s.symptom_id, s.symptom_name, CAST(coalesce(rem.n, 0) AS BIGINT) AS remedies,
       CAST(coalesce(spc.n, 0) AS BIGINT) AS specialties, CAST(coalesce(dc.n, 0) AS BIGINT) AS doctors
FROM symptoms s LEFT JOIN rem USING (symptom_id) LEFT JOIN spc USING (symptom_id)
LEFT JOIN dc USING (symptom_id)
