WITH f AS (
  SELECT * FROM users
  WHERE contains(lower(username), 'ra') AND contains(lower(coalesce(department, '')), 'divisão')
), n AS (SELECT count(*) AS total FROM f),
p AS (SELECT least(greatest(2, 1), greatest(CAST(ceil(total / 25.0) AS BIGINT), 1)) AS page FROM n),
numbered AS (SELECT row_number() OVER (ORDER BY username, id) AS pos, * FROM f)
SELECT CAST(pos AS INTEGER) AS pos, username, is_admin, department FROM numbered, p
WHERE pos > (p.page - 1) * 25 AND pos <= p.page * 25
