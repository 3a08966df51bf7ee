-- Shared steps of the triage statements: tokens, matches, kept symptoms,
-- remedy and doctor counts per request.
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
      || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
      || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200)
      || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
      || chr(12288) AS w
),
req AS (SELECT DISTINCT request_id, user_id, symptoms_input, ts FROM symptom_requests),
tok AS (
  SELECT request_id, user_id, ts,
         symptoms_input IS NULL OR trim(symptoms_input, w) = '' AS blank,
         list_distinct(list_filter(
           list_transform(string_split(coalesce(symptoms_input, ''), ','),
                          lambda p: lower(trim(p, w))),
           lambda p: length(p) > 0)) AS toks
  FROM req, ws
),
m AS (
  SELECT DISTINCT t.request_id, s.symptom_id, s.priority, s.symptom_name
  FROM (SELECT request_id, unnest(toks) AS token FROM tok) t
  JOIN symptoms s ON t.token = lower(s.symptom_name)
),
mc AS (SELECT request_id, count(*) AS n FROM m GROUP BY request_id),
ranked AS (
  SELECT m.*, row_number() OVER (
           PARTITION BY m.request_id
           ORDER BY CASE WHEN mc.n > 3 THEN coalesce(m.priority, -1000000000) ELSE 0 END DESC,
                    m.symptom_id) AS pos
  FROM m JOIN mc USING (request_id)
),
kept AS (SELECT * FROM ranked WHERE pos <= 3),
summ AS (
  SELECT request_id,
         string_agg(array_to_string(list_transform(range(1, length(symptom_name) + 1),
             lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(symptom_name, i - 1, 1), '\p{L}')
                            THEN upper(substring(symptom_name, i, 1))
                            ELSE lower(substring(symptom_name, i, 1)) END), ''),
           ', ' ORDER BY pos) AS summary
  FROM kept GROUP BY request_id
),
rem AS (
  SELECT request_id, count(*) AS n FROM (
    SELECT DISTINCT k.request_id, r.rec_name, r.rec_type, r.instructions, r.disclaimer
    FROM kept k JOIN symptom_remedies sr ON sr.symptom_id = k.symptom_id
    JOIN remedies r ON r.rec_id = sr.rec_id) GROUP BY request_id
),
spec AS (
  SELECT DISTINCT k.request_id, sp.specialty_id
  FROM kept k JOIN symptom_specialties ss ON ss.symptom_id = k.symptom_id
  JOIN specialties sp ON sp.specialty_id = ss.specialty_id
),
doc AS (
  SELECT spec.request_id, count(*) AS n
  FROM spec JOIN doctors d ON d.specialty_id = spec.specialty_id GROUP BY spec.request_id
)
