WITH c AS (
  SELECT id, CASE WHEN starts_with(page, 'DIVISAO:') THEN 'division' ELSE 'page' END AS kind, username,
         CASE WHEN starts_with(page, 'DIVISAO:') THEN substr(page, 9) ELSE page END AS target,
         CASE WHEN action IN ('CONCEDIDO', 'GRANT') THEN true WHEN action IN ('REMOVIDO', 'REMOVE') THEN false END AS g
  FROM grant_audit
), v AS (
  SELECT * FROM c
  WHERE g IS NOT NULL AND username <> '' AND CASE WHEN kind = 'division' THEN target IN ('DIJUD', 'DIPEX', 'DIDOP', 'DIDOC', 'DIDAS')
        ELSE target IN ('home', 'home_v2', 'search', 'inserir_dados', 'dashboard_divisao', 'dashboard_divisao_v2',
                        'pesquisar_divisao', 'editar_registro', 'upload', 'editar', 'insights', 'permissions', 'audit') END
), cur AS (
  SELECT DISTINCT 'page' AS kind, username, page AS target FROM page_grants
  UNION SELECT DISTINCT 'division', username, division FROM division_grants
), seq AS (
  SELECT v.*, lag(g) OVER (PARTITION BY kind, username, target ORDER BY id) AS prev,
         EXISTS (SELECT 1 FROM cur WHERE cur.kind = v.kind AND cur.username IS NOT DISTINCT FROM v.username
                 AND cur.target IS NOT DISTINCT FROM v.target) AS held
  FROM v
)
SELECT id, kind, username, target, CASE WHEN g THEN 'CONCEDIDO' ELSE 'REMOVIDO' END AS action
FROM seq WHERE g <> coalesce(prev, held)
