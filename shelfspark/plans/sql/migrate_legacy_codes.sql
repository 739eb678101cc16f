WITH l AS (
  SELECT *, nullif(trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS c,
         row_number() OVER (PARTITION BY trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) ORDER BY updated_at DESC NULLS LAST, id DESC) AS n
  FROM legacy_codes
), r AS (SELECT trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS c, max(id) AS record_id FROM records GROUP BY 1),
o AS (
  SELECT l.*, r.record_id, CASE WHEN l.c IS NULL THEN 'no_code' WHEN r.c IS NOT NULL THEN 'catalogued' WHEN n > 1 THEN 'superseded' ELSE 'migrated' END AS outcome
  FROM l LEFT JOIN r ON r.c = l.c
)
SELECT id, outcome, c AS code, record_id, CASE WHEN outcome = 'migrated' THEN upper(right(source_table, 5)) END AS division,
       CASE WHEN outcome = 'migrated' THEN concat_ws(', ', nullif(trim(box, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), ''), nullif(trim(bundle, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '')) END AS notation
FROM o
