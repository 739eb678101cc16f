WITH cur AS (SELECT DISTINCT username, division FROM division_grants),
m AS (SELECT DISTINCT username FROM users
      WHERE contains(lower(username), 'ra') AND contains(lower(coalesce(department, '')), 'divisão')),
new AS (SELECT username, 'DIDAS' AS division FROM m
        WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.username = m.username AND cur.division = 'DIDAS'))
SELECT username, division, false AS changed FROM cur
UNION ALL SELECT username, division, true FROM new
