WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-05-02', DATE '2026-06-30', INTERVAL 1 DAY) t(d)
), a AS (
  SELECT DISTINCT ON (id) id, created_at,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
), agg AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS attempts, count(*) FILTER (WHERE st = 'ENCONTRADO') AS successful
  FROM a WHERE st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO')
    AND created_at >= TIMESTAMP '2026-05-02 00:00:00' AND created_at < TIMESTAMP '2026-07-01 00:00:00'
  GROUP BY 1
)
SELECT days.day, strftime(days.day, '%d/%m') AS label, coalesce(attempts, 0) AS attempts, coalesce(successful, 0) AS successful
FROM days LEFT JOIN agg USING (day)
ORDER BY day
