SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS pos, id, source_table, collection, title, code, box, bundle, notes, published
FROM legacy_codes
WHERE source_table = 'codes_dijud' AND coalesce(title, '') ILIKE '%inventário%'
ORDER BY id
LIMIT 50
