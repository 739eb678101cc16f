WITH p AS (
  SELECT seq, nullif(trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS c, nullif(trim(notation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS n
  FROM record_edits WHERE form = 'manual_entry'
), k AS (
  SELECT seq, CASE WHEN c IS NOT NULL THEN 'code' WHEN n IS NOT NULL THEN 'notation' ELSE 'rejected' END AS kind, c, n FROM p
)
SELECT seq, kind,
       CASE kind WHEN 'code' THEN (SELECT max(id) FROM records r WHERE upper(trim(r.code)) = upper(k.c))
                 WHEN 'notation' THEN (SELECT max(id) FROM records r WHERE upper(trim(r.notation)) = upper(k.n)) END IS NOT NULL AS found,
       CASE kind WHEN 'code' THEN (SELECT max(id) FROM records r WHERE upper(trim(r.code)) = upper(k.c))
                 WHEN 'notation' THEN (SELECT max(id) FROM records r WHERE upper(trim(r.notation)) = upper(k.n)) END AS record_id
FROM k
