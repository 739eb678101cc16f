WITH a AS (SELECT DISTINCT ON (id) * FROM attempts),
n AS (
  SELECT *, upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st FROM a
)
SELECT id,
       CASE WHEN st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') THEN 'accepted' ELSE 'rejected' END AS outcome,
       record_id,
       CASE WHEN st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') THEN st END AS status,
       coalesce(trim(note, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS note, created_by, created_at
FROM n
