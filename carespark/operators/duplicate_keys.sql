-- Key and unique-column values found in two or more rows.
WITH v AS (
  SELECT 'symptoms' AS t, 'symptom_id' AS c, CAST(symptom_id AS VARCHAR) AS value FROM symptoms
  UNION ALL SELECT 'symptoms', 'symptom_name', symptom_name FROM symptoms
  UNION ALL SELECT 'remedies', 'rec_id', CAST(rec_id AS VARCHAR) FROM remedies
  UNION ALL SELECT 'symptom_remedies', 'mapping_id', CAST(mapping_id AS VARCHAR) FROM symptom_remedies
  UNION ALL SELECT 'specialties', 'specialty_id', CAST(specialty_id AS VARCHAR) FROM specialties
  UNION ALL SELECT 'specialties', 'specialty_name', specialty_name FROM specialties
  UNION ALL SELECT 'symptom_specialties', 'map_id', CAST(map_id AS VARCHAR) FROM symptom_specialties
  UNION ALL SELECT 'doctors', 'doctor_id', CAST(doctor_id AS VARCHAR) FROM doctors
  UNION ALL SELECT 'doctors', 'email', email FROM doctors
  UNION ALL SELECT 'patients', 'user_id', CAST(user_id AS VARCHAR) FROM patients
  UNION ALL SELECT 'patients', 'email', email FROM patients
  UNION ALL SELECT 'appointments', 'appointment_id', CAST(appointment_id AS VARCHAR) FROM appointments
)
SELECT t AS table_name, c AS column_name, value, count(*) AS occurrences
FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
