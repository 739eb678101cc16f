WITH a AS (
  SELECT DISTINCT ON (id) id, record_id, created_at,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
), c AS (SELECT * FROM a WHERE st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO')),
per AS (
  SELECT record_id, count(*) AS attempts, count(*) FILTER (WHERE st = 'ENCONTRADO') AS successful,
         arg_max({'s': st}, (created_at, id)).s AS last_status, max(created_at) AS last_attempt_at
  FROM c GROUP BY record_id
)
SELECT r.id, r.code, trim(r.division) AS division, coalesce(per.attempts, 0) AS attempts,
       coalesce(per.successful, 0) AS successful, per.last_status, per.last_attempt_at
FROM records r LEFT JOIN per ON per.record_id = r.id
WHERE r.located IS NOT TRUE
