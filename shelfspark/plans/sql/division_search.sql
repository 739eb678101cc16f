SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS pos,
       id, collection, title, code, notation, shelf, registered_on, located_on, notes,
       upper(trim(division)) AS division, coalesce(located, false) AS located
FROM records
WHERE upper(trim(division)) = 'DIPEX' AND coalesce(notation, '') ILIKE '%caixa 1_,%'
ORDER BY id DESC
LIMIT 2000
