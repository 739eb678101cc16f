WITH c AS (
  SELECT id, CASE WHEN starts_with(page, 'DIVISAO:') THEN 'division' ELSE 'page' END AS kind, username,
         CASE WHEN starts_with(page, 'DIVISAO:') THEN substr(page, 9) ELSE page END AS target,
         CASE WHEN action IN ('CONCEDIDO', 'GRANT') THEN true WHEN action IN ('REMOVIDO', 'REMOVE') THEN false END AS g
  FROM grant_audit
), last AS (
  SELECT kind, username, target FROM c WHERE g IS NOT NULL GROUP BY kind, username, target HAVING arg_max(g, id)
), cur AS (
  SELECT DISTINCT 'page' AS kind, username, page AS target FROM page_grants
  UNION SELECT DISTINCT 'division', username, division FROM division_grants
)
SELECT coalesce(l.kind, c.kind) AS kind, coalesce(l.username, c.username) AS username, coalesce(l.target, c.target) AS target,
       l.kind IS NOT NULL AS in_log, c.kind IS NOT NULL AS in_current
FROM last l FULL OUTER JOIN cur c
  ON l.kind = c.kind AND l.username IS NOT DISTINCT FROM c.username AND l.target IS NOT DISTINCT FROM c.target
