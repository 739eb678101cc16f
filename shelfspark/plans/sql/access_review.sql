WITH u AS (SELECT lower(username) AS n, bool_or(is_admin IS NOT DISTINCT FROM 1) AS a FROM users GROUP BY 1),
p AS (SELECT lower(username) AS n, count(DISTINCT page) AS c FROM page_grants GROUP BY 1),
d AS (SELECT lower(username) AS n, count(DISTINCT nullif(upper(trim(division)), '')) AS c FROM division_grants GROUP BY 1),
l AS (SELECT lower(created_by) AS n, max(created_at) AS t FROM audit_log GROUP BY 1),
names AS (SELECT n FROM u UNION SELECT n FROM p UNION SELECT n FROM d)
SELECT n AS username, coalesce(u.a, false) AS is_admin, coalesce(p.c, 0) AS pages, coalesce(d.c, 0) AS divisions, l.t AS last_action_at,
       CASE WHEN u.n IS NULL THEN 'unknown_user'
            WHEN NOT u.a AND coalesce(p.c, 0) = 0 AND coalesce(d.c, 0) = 0 THEN 'no_access'
            WHEN l.t IS NULL OR l.t < TIMESTAMP '2026-01-01 00:00:00' THEN 'dormant' ELSE 'active' END AS state
FROM names LEFT JOIN u USING (n) LEFT JOIN p USING (n) LEFT JOIN d USING (n) LEFT JOIN l USING (n)
WHERE n <> ''
