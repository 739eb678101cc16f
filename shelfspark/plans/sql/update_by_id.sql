WITH e AS (
  SELECT seq, submitted_by, record_id, collection, title, notation, shelf, notes, registered_on, located_on, located,
         nullif(trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS c, upper(nullif(trim(division, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '')) AS d,
         CASE WHEN regexp_matches(registered_on, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(registered_on, '%Y-%m-%d')::DATE END AS reg,
         CASE WHEN regexp_matches(located_on, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(located_on, '%Y-%m-%d')::DATE END AS loc
  FROM record_edits WHERE form = 'edit_by_id'
), pre AS (
  SELECT e.*,
         NOT EXISTS (SELECT 1 FROM records r WHERE r.id = e.record_id)
         OR d IS NULL OR d NOT IN ('DIJUD', 'DIPEX', 'DIDOP', 'DIDOC', 'DIDAS')
         OR (registered_on IS NOT NULL AND registered_on <> '' AND reg IS NULL)
         OR (located_on IS NOT NULL AND located_on <> '' AND loc IS NULL)
         OR (c IS NOT NULL AND EXISTS (SELECT 1 FROM records r WHERE r.code = e.c AND r.id <> e.record_id)) AS bad
  FROM e
), claims AS (
  SELECT c, arg_min(record_id, seq) AS claimant FROM pre WHERE NOT bad AND c IS NOT NULL GROUP BY c
), ok AS (
  SELECT pre.* FROM pre LEFT JOIN claims USING (c)
  WHERE NOT bad AND (pre.c IS NULL OR claims.claimant = pre.record_id)
), last AS (
  SELECT record_id AS k, arg_max({
    'collection': collection, 'title': title, 'code': c, 'notation': notation, 'shelf': shelf, 'registered_on': reg,
    'located_on': CASE WHEN coalesce(located = 'true', false) AND loc IS NULL THEN DATE '2026-06-30' ELSE loc END,
    'notes': notes, 'division': d, 'located': coalesce(located = 'true', false), 'by': submitted_by}, seq) AS v
  FROM ok GROUP BY record_id
)
SELECT r.id,
       CASE WHEN l.k IS NOT NULL THEN l.v.collection ELSE r.collection END AS collection,
       CASE WHEN l.k IS NOT NULL THEN l.v.title ELSE r.title END AS title,
       CASE WHEN l.k IS NOT NULL THEN l.v.code ELSE r.code END AS code,
       CASE WHEN l.k IS NOT NULL THEN l.v.notation ELSE r.notation END AS notation,
       CASE WHEN l.k IS NOT NULL THEN l.v.shelf ELSE r.shelf END AS shelf,
       CASE WHEN l.k IS NOT NULL THEN l.v.registered_on ELSE r.registered_on END AS registered_on,
       CASE WHEN l.k IS NOT NULL THEN l.v.located_on ELSE r.located_on END AS located_on,
       CASE WHEN l.k IS NOT NULL THEN l.v.notes ELSE r.notes END AS notes,
       CASE WHEN l.k IS NOT NULL THEN l.v.division ELSE r.division END AS division,
       CASE WHEN l.k IS NOT NULL THEN l.v.located ELSE r.located END AS located,
       r.inserted_by, r.inserted_at,
       CASE WHEN l.k IS NOT NULL THEN l.v.by ELSE r.updated_by END AS updated_by,
       CASE WHEN l.k IS NOT NULL THEN TIMESTAMP '2026-06-30 12:00:00' ELSE r.updated_at END AS updated_at
FROM records r LEFT JOIN last l ON l.k = r.id
