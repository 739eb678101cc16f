WITH a AS (
  SELECT DISTINCT ON (id) id, record_id,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
), per AS (
  SELECT record_id, bool_or(st = 'ENCONTRADO') AS hit FROM a
  WHERE st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') AND record_id IS NOT NULL GROUP BY record_id
)
SELECT trim(r.division) AS division, count(*) AS searched, count(*) FILTER (WHERE per.hit) AS found_by_search,
       round_even(100.0 * count(*) FILTER (WHERE per.hit) / count(*), 2) AS pct_found,
       count(*) FILTER (WHERE r.located IS NOT TRUE) AS still_missing
FROM records r JOIN per ON per.record_id = r.id
WHERE r.division IS NOT NULL AND trim(r.division) <> ''
GROUP BY 1
