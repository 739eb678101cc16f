SELECT trim(division) AS division_key,
       CAST(row_number() OVER (PARTITION BY trim(division) ORDER BY located_on DESC, id DESC) AS INTEGER) AS pos,
       id, collection, title, code, notation, shelf, registered_on, located_on, notes, division, located,
       inserted_by, inserted_at, updated_by, updated_at
FROM records
WHERE division IS NOT NULL AND trim(division) <> '' AND located AND located_on >= DATE '2025-06-30'
