WITH a AS (
  SELECT DISTINCT ON (id) id, created_by, created_at,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
  WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00' AND created_at < TIMESTAMP '2026-07-01 00:00:00'
), per AS (
  SELECT created_by AS username, count(*) AS attempts, count(*) FILTER (WHERE st = 'ENCONTRADO') AS successful
  FROM a WHERE st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') AND created_by IS NOT NULL GROUP BY created_by
)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, username) AS INTEGER) AS rank, username, attempts, successful
FROM per ORDER BY attempts DESC, username LIMIT 10
