WITH e AS (
  SELECT seq, code, collection, title, notation, shelf, notes, division, located_on AS raw_lo,
         CASE WHEN regexp_matches(located_on, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(located_on, '%Y-%m-%d')::DATE END AS located_on
  FROM record_edits WHERE form = 'edit_description' AND code IS NOT NULL
), v AS (SELECT * FROM e WHERE raw_lo IS NULL OR raw_lo = '' OR located_on IS NOT NULL),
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
       r.located, r.inserted_by, r.inserted_at, r.updated_by, r.updated_at
FROM records r LEFT JOIN last l ON r.code = l.k
