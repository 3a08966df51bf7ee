-- Rows whose reference names no parent row.
SELECT 'symptom_remedies' AS child_table, 'symptom_id' AS fk_column, mapping_id AS row_id, symptom_id AS missing_value
  FROM symptom_remedies WHERE symptom_id IS NOT NULL AND symptom_id NOT IN (SELECT symptom_id FROM symptoms)
UNION ALL SELECT 'symptom_remedies', 'rec_id', mapping_id, rec_id FROM symptom_remedies
  WHERE rec_id IS NOT NULL AND rec_id NOT IN (SELECT rec_id FROM remedies)
UNION ALL SELECT 'symptom_specialties', 'symptom_id', map_id, symptom_id FROM symptom_specialties
  WHERE symptom_id IS NOT NULL AND symptom_id NOT IN (SELECT symptom_id FROM symptoms)
UNION ALL SELECT 'symptom_specialties', 'specialty_id', map_id, specialty_id FROM symptom_specialties
  WHERE specialty_id IS NOT NULL AND specialty_id NOT IN (SELECT specialty_id FROM specialties)
UNION ALL SELECT 'doctors', 'specialty_id', doctor_id, specialty_id FROM doctors
  WHERE specialty_id IS NOT NULL AND specialty_id NOT IN (SELECT specialty_id FROM specialties)
UNION ALL SELECT 'appointments', 'user_id', appointment_id, user_id FROM appointments
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM patients)
UNION ALL SELECT 'appointments', 'doctor_id', appointment_id, doctor_id FROM appointments
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors)
