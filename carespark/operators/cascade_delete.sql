-- Rows removed by deleting symptoms 1 and 2, remedy 1 and specialty 1.
SELECT 'symptoms' AS table_name, symptom_id AS row_id FROM symptoms WHERE symptom_id IN (1, 2)
UNION ALL SELECT 'remedies', rec_id FROM remedies WHERE rec_id IN (1)
UNION ALL SELECT 'specialties', specialty_id FROM specialties WHERE specialty_id IN (1)
UNION ALL SELECT 'symptom_remedies', mapping_id FROM symptom_remedies WHERE symptom_id IN (1, 2) OR rec_id IN (1)
UNION ALL SELECT 'symptom_specialties', map_id FROM symptom_specialties
  WHERE symptom_id IN (1, 2) OR specialty_id IN (1)
UNION ALL SELECT 'doctors', doctor_id FROM doctors WHERE specialty_id IN (1)
