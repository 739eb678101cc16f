WITH a AS (
  SELECT DISTINCT ON (id) id, record_id, created_at,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
), last AS (
  SELECT record_id, max(created_at) AS last_attempt_at FROM a
  WHERE st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') AND record_id IS NOT NULL GROUP BY record_id
), s AS (
  SELECT r.id, r.code, trim(r.division) AS division, l.last_attempt_at
  FROM records r LEFT JOIN last l ON l.record_id = r.id
  WHERE r.located IS NOT TRUE AND (l.last_attempt_at IS NULL OR l.last_attempt_at < TIMESTAMP '2026-01-01 00:00:00')
)
SELECT CAST(row_number() OVER (ORDER BY last_attempt_at ASC NULLS FIRST, id) AS INTEGER) AS pos, id, code, division, last_attempt_at
FROM s
