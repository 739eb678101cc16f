WITH a AS (
  SELECT DISTINCT ON (id) id, record_id, created_by, created_at,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts WHERE record_id IN (SELECT id FROM records)
), n AS (
  SELECT *, 1 + coalesce(sum(CASE WHEN st = 'ENCONTRADO' THEN 1 END) OVER (
    PARTITION BY record_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS search_no
  FROM a WHERE st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO')
)
SELECT record_id, search_no, min(created_at) AS started_at, max(created_at) FILTER (WHERE st = 'ENCONTRADO') AS found_at,
       count(*) AS attempts, count(DISTINCT created_by) AS searchers
FROM n GROUP BY record_id, search_no
