-- Broken NOT NULL rules and remedy types outside the allowed four.
SELECT 'symptoms' AS table_name, symptom_id AS row_id, 'symptom_name' AS column_name, 'not_null' AS rule,
       CAST(NULL AS VARCHAR) AS value FROM symptoms WHERE symptom_name IS NULL
UNION ALL SELECT 'remedies', rec_id, 'rec_name', 'not_null', NULL FROM remedies WHERE rec_name IS NULL
UNION ALL SELECT 'remedies', rec_id, 'rec_type', 'not_null', NULL FROM remedies WHERE rec_type IS NULL
UNION ALL SELECT 'remedies', rec_id, 'instructions', 'not_null', NULL FROM remedies WHERE instructions IS NULL
UNION ALL SELECT 'remedies', rec_id, 'rec_type', 'domain', rec_type FROM remedies
  WHERE rec_type IS NOT NULL AND rec_type NOT IN ('Home Remedy', 'Dietary', 'Ayurvedic', 'Tablet')
UNION ALL SELECT 'symptom_remedies', mapping_id, 'symptom_id', 'not_null', NULL FROM symptom_remedies WHERE symptom_id IS NULL
UNION ALL SELECT 'symptom_remedies', mapping_id, 'rec_id', 'not_null', NULL FROM symptom_remedies WHERE rec_id IS NULL
UNION ALL SELECT 'specialties', specialty_id, 'specialty_name', 'not_null', NULL FROM specialties WHERE specialty_name IS NULL
UNION ALL SELECT 'symptom_specialties', map_id, 'symptom_id', 'not_null', NULL FROM symptom_specialties WHERE symptom_id IS NULL
UNION ALL SELECT 'symptom_specialties', map_id, 'specialty_id', 'not_null', NULL FROM symptom_specialties WHERE specialty_id IS NULL
UNION ALL SELECT 'doctors', doctor_id, 'name', 'not_null', NULL FROM doctors WHERE name IS NULL
UNION ALL SELECT 'doctors', doctor_id, 'specialty_id', 'not_null', NULL FROM doctors WHERE specialty_id IS NULL
UNION ALL SELECT 'patients', user_id, 'name', 'not_null', NULL FROM patients WHERE name IS NULL
UNION ALL SELECT 'patients', user_id, 'credential', 'not_null', NULL FROM patients WHERE credential IS NULL
