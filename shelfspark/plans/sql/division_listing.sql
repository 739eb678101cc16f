SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS pos,
       id, collection, title, code, notation, shelf, registered_on, located_on, notes
FROM records WHERE trim(division) = 'DIJUD'
