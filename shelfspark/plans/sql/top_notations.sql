SELECT CAST(row_number() OVER (ORDER BY total DESC, notation_raw) AS INTEGER) AS rank, notation_raw, trim(notation_raw) AS notation, total
FROM (SELECT notation AS notation_raw, count(*) AS total FROM records
      WHERE notation IS NOT NULL AND trim(notation) <> '' GROUP BY notation)
ORDER BY total DESC, notation_raw
LIMIT 10
