-- Typed symptom words that match no catalog name.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
      || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
      || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200)
      || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
      || chr(12288) AS w
),
req AS (SELECT DISTINCT request_id, symptoms_input FROM symptom_requests),
toks AS (
  SELECT request_id, unnest(list_filter(
           list_transform(string_split(coalesce(symptoms_input, ''), ','),
                          lambda p: lower(trim(p, w))),
           lambda p: length(p) > 0)) AS token
  FROM req, ws
)
SELECT token, count(DISTINCT request_id) AS requests, count(*) AS occurrences
FROM toks WHERE token NOT IN (SELECT lower(symptom_name) FROM symptoms)
GROUP BY token
