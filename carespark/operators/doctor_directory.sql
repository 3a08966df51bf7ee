-- Bookable doctors in name order.
SELECT doctor_id, name, CASE WHEN specialty IS NULL OR specialty = '' THEN 'General' ELSE specialty END AS specialty,
       row_number() OVER (ORDER BY name, doctor_id) AS pos
FROM doctors WHERE name IS NOT NULL AND name <> ''
