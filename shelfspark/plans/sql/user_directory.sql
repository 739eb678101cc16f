SELECT CAST(row_number() OVER (ORDER BY username, id) AS INTEGER) AS pos, username, is_admin, coalesce(department, '') AS department
FROM users
