WITH p AS (
  SELECT seq, trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS code FROM record_edits WHERE form = 'edit_by_code'
)
SELECT p.seq, p.code, r.id IS NOT NULL AS found, r.id AS record_id
FROM p LEFT JOIN records r ON r.code = p.code AND p.code <> ''
