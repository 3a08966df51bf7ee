-- Consultation mode and hours from the availability text.
WITH d AS (
  SELECT doctor_id, availability,
         CASE WHEN strpos(availability, '/') > 0
              THEN substr(availability, strpos(availability, '/') + 1) END AS rest
  FROM doctors
),
p AS (
  SELECT *, coalesce(regexp_full_match(rest, '([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]'), false) AS ok
  FROM d
)
SELECT doctor_id, split_part(availability, '/', 1) AS mode,
       CASE WHEN ok THEN substr(rest, 1, 5) END AS start_time,
       CASE WHEN ok THEN substr(rest, 7, 5) END AS end_time,
       CASE WHEN ok THEN ((CAST(substr(rest, 7, 2) AS INTEGER) * 60 + CAST(substr(rest, 10, 2) AS INTEGER))
                        - (CAST(substr(rest, 1, 2) AS INTEGER) * 60 + CAST(substr(rest, 4, 2) AS INTEGER))) / 60.0
       END AS hours
FROM p
