WITH a AS (
  SELECT DISTINCT ON (id) id, record_id,
         upper(trim(CASE WHEN status IS NULL OR status = '' THEN 'PROCURANDO' ELSE status END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS st
  FROM attempts
), per AS (
  SELECT record_id, count(*) AS attempts, count(*) FILTER (WHERE st = 'ENCONTRADO') AS successful
  FROM a WHERE st IN ('PROCURANDO', 'NAO_ENCONTRADO', 'ENCONTRADO') GROUP BY record_id
)
SELECT trim(r.division) AS division, count(*) AS total,
       count(*) FILTER (WHERE r.located) AS located,
       count(*) FILTER (WHERE r.located IS NOT TRUE) AS flag_missing,
       round_even(100.0 * count(*) FILTER (WHERE r.located IS NOT TRUE) / count(*), 2) AS pct_flag_missing,
       count(*) FILTER (WHERE contains(lower(r.notes), 'não localizado')) AS note_missing,
       count(*) FILTER (WHERE r.notes = 'Não localizado') AS exact_missing,
       CAST(coalesce(sum(per.attempts), 0) AS BIGINT) AS attempts,
       CAST(coalesce(sum(per.successful), 0) AS BIGINT) AS successful
FROM records r LEFT JOIN per ON per.record_id = r.id
WHERE r.division IS NOT NULL AND trim(r.division) <> ''
GROUP BY 1
