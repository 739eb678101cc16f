WITH e AS (
  SELECT seq, nullif(trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS c, nullif(trim(division, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS d,
         coalesce(nullif(trim(notation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), ''),
                  nullif(concat_ws(', ', nullif(trim(number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), ''), nullif(trim(box, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), ''), nullif(trim(bundle, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '')), '')) AS n
  FROM record_edits WHERE form = 'manual_entry'
)
SELECT seq,
       CASE WHEN d IS NULL OR (c IS NULL AND n IS NULL) OR (c IS NOT NULL AND n IS NOT NULL) THEN 'rejected' ELSE 'valid' END AS outcome,
       CASE WHEN d IS NULL THEN 'no_division' WHEN c IS NULL AND n IS NULL THEN 'no_key'
            WHEN c IS NOT NULL AND n IS NOT NULL THEN 'both_keys' END AS reason,
       n AS notation
FROM e
