-- Specialty text and generated biography per doctor.
SELECT d.doctor_id, coalesce(s.specialty_name, 'General Physician (GP)') AS specialty_text,
       CASE WHEN d.experience IS NOT NULL AND d.availability IS NOT NULL THEN
         d.name || ' is a board-certified ' || coalesce(s.specialty_name, 'General Physician (GP)')
         || ' with ' || CAST(d.experience AS VARCHAR) || ' years of experience. Available '
         || split_part(d.availability, '/', 1) || '.' END AS biography
FROM doctors d LEFT JOIN specialties s USING (specialty_id)
