WITH ok AS (
  SELECT * FROM attempts
  WHERE upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) = 'ENCONTRADO'
    AND record_id IS NOT NULL
), last AS (
  SELECT record_id, arg_max({'by': created_by}, (created_at, id)).by AS by, max(created_at) AS at FROM ok GROUP BY record_id
)
SELECT r.id, r.collection, r.title, r.code, r.notation, r.shelf, r.registered_on, r.located_on, r.notes, r.division,
       CASE WHEN l.record_id IS NOT NULL THEN true ELSE r.located END AS located,
       r.inserted_by, r.inserted_at,
       CASE WHEN l.record_id IS NOT NULL THEN l.by ELSE r.updated_by END AS updated_by,
       CASE WHEN l.record_id IS NOT NULL THEN l.at ELSE r.updated_at END AS updated_at
FROM records r LEFT JOIN last l ON l.record_id = r.id
