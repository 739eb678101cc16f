WITH me AS (SELECT * FROM users WHERE username = 'sala.consulta'),
allowed AS (
  SELECT DISTINCT trim(r.division) AS d FROM me, records r
  WHERE me.is_admin = 1 AND r.division IS NOT NULL AND trim(r.division) <> ''
  UNION
  SELECT DISTINCT trim(g.division) FROM me JOIN division_grants g ON g.username = me.username
  WHERE me.is_admin <> 1 AND g.division IS NOT NULL AND trim(g.division) <> ''
)
SELECT r.* FROM records r WHERE trim(r.division) IN (SELECT d FROM allowed)
