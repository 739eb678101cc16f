SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS pos,
       id, collection, title, code, notation, shelf, registered_on, located_on, notes,
       upper(trim(division)) AS division, coalesce(located, false) AS located
FROM records
WHERE upper(trim(division)) = 'DIJUD' AND (
  coalesce(collection, '') ILIKE '%ação%' OR coalesce(title, '') ILIKE '%ação%' OR coalesce(code, '') ILIKE '%ação%'
  OR coalesce(notation, '') ILIKE '%ação%' OR coalesce(shelf, '') ILIKE '%ação%' OR coalesce(notes, '') ILIKE '%ação%'
  OR coalesce(division, '') ILIKE '%ação%')
ORDER BY id DESC
LIMIT 2000
