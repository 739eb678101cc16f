SELECT DISTINCT u.username, trim(r.division) AS division
FROM users u, records r
WHERE u.is_admin = 1 AND r.division IS NOT NULL AND trim(r.division) <> ''
UNION
SELECT DISTINCT u.username, trim(g.division)
FROM users u JOIN division_grants g ON g.username = u.username
WHERE u.is_admin <> 1 AND g.division IS NOT NULL AND trim(g.division) <> ''
