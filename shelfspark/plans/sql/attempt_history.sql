WITH a AS (
  SELECT DISTINCT ON (id) id, record_id, note, created_by, created_at,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
)
SELECT a.record_id,
       CAST(row_number() OVER (PARTITION BY a.record_id ORDER BY a.created_at DESC, a.id DESC) AS INTEGER) AS pos,
       a.id, a.st AS status, coalesce(trim(a.note, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS note, a.created_by, a.created_at
FROM a
WHERE a.st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') AND a.record_id IN (SELECT id FROM records)
