SELECT CAST(row_number() OVER (ORDER BY department) AS INTEGER) AS pos, department
FROM (SELECT DISTINCT department FROM users WHERE department IS NOT NULL AND department <> '')
