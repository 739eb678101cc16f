SELECT CAST(row_number() OVER (ORDER BY located_on DESC, id DESC) AS INTEGER) AS pos, id, code, title,
       upper(trim(division)) AS division, located_on, updated_by
FROM records
WHERE located AND located_on BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
ORDER BY located_on DESC, id DESC
LIMIT 200
