SELECT seq, concat_ws(', ', nullif(trim(number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), ''), nullif(trim(box, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), ''), nullif(trim(bundle, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '')) AS composed
FROM record_edits
