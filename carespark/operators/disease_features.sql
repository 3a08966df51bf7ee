-- 0/1 vocabulary vectors of every distinct case.
WITH c AS (SELECT DISTINCT case_id, symptoms, label FROM disease_cases),
n AS (SELECT count(*) AS n FROM symptom_vocabulary),
u AS (SELECT case_id, unnest(symptoms) AS s FROM c),
k AS (
  SELECT u.case_id, list(DISTINCT v.pos) AS ps
  FROM u JOIN symptom_vocabulary v ON v.symptom = u.s GROUP BY u.case_id
)
SELECT c.case_id, c.label,
       list_transform(range(1, n.n + 1), lambda p: CAST(CASE WHEN list_contains(coalesce(k.ps, []), p)
                                                        THEN 1 ELSE 0 END AS INTEGER)) AS features,
       CAST(len(coalesce(k.ps, [])) AS INTEGER) AS known_items
FROM c LEFT JOIN k USING (case_id), n
