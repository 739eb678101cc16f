WITH a AS (
  SELECT DISTINCT ON (id) id, record_id, created_at,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
), r AS (
  SELECT record_id, min(created_at) AS first, min(created_at) FILTER (WHERE st = 'ENCONTRADO') AS found
  FROM a WHERE st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') GROUP BY record_id
), d AS (
  SELECT CAST(date_trunc('month', first) AS DATE) AS month, upper(trim(coalesce(division, ''))) AS division,
         (epoch_us(found) - epoch_us(first)) / 86400e6 AS days
  FROM r JOIN records ON records.id = r.record_id
)
SELECT month, division, count(*) AS searched, count(days) AS found, count(*) FILTER (WHERE days <= 30) AS found_30,
       count(*) FILTER (WHERE days <= 90) AS found_90, median(days) AS median_days
FROM d GROUP BY month, division
