WITH e AS (
  SELECT seq, submitted_by, collection, title, notation, shelf, notes,
         nullif(trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS code, upper(nullif(trim(division, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '')) AS division,
         CASE WHEN regexp_matches(located_on, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(located_on, '%Y-%m-%d')::DATE END AS located_on,
         coalesce(located = 'true', false) AS located
  FROM record_edits WHERE form = 'edit_by_code'
), v AS (SELECT * FROM e WHERE code IS NOT NULL AND division IS NOT NULL),
last AS (SELECT code AS k, arg_max(v, seq) AS v FROM v GROUP BY code)
SELECT r.id,
       CASE WHEN l.k IS NOT NULL THEN l.v.collection ELSE r.collection END AS collection,
       CASE WHEN l.k IS NOT NULL THEN l.v.title ELSE r.title END AS title,
       r.code,
       CASE WHEN l.k IS NOT NULL THEN l.v.notation ELSE r.notation END AS notation,
       CASE WHEN l.k IS NOT NULL THEN l.v.shelf ELSE r.shelf END AS shelf,
       r.registered_on,
       CASE WHEN l.k IS NOT NULL THEN l.v.located_on ELSE r.located_on END AS located_on,
       CASE WHEN l.k IS NOT NULL THEN l.v.notes ELSE r.notes END AS notes,
       CASE WHEN l.k IS NOT NULL THEN l.v.division ELSE r.division END AS division,
       CASE WHEN l.k IS NOT NULL THEN l.v.located ELSE r.located END AS located,
       r.inserted_by, r.inserted_at,
       CASE WHEN l.k IS NOT NULL THEN l.v.submitted_by ELSE r.updated_by END AS updated_by,
       CASE WHEN l.k IS NOT NULL THEN TIMESTAMP '2026-06-30 12:00:00' ELSE r.updated_at END AS updated_at
FROM records r LEFT JOIN last l ON r.code = l.k
