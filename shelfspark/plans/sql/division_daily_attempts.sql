WITH a AS (
  SELECT DISTINCT ON (id) id, record_id, created_at,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
)
SELECT trim(r.division) AS division, CAST(a.created_at AS DATE) AS day,
       count(*) AS attempts, count(*) FILTER (WHERE a.st = 'ENCONTRADO') AS successful
FROM a JOIN records r ON a.record_id = r.id
WHERE a.st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') AND a.created_at >= TIMESTAMP '2025-06-30 00:00:00'
  AND r.division IS NOT NULL AND trim(r.division) <> ''
GROUP BY 1, 2
