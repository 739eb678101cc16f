WITH menu AS (
  SELECT * FROM (VALUES (1, 'home'), (2, 'home_v2'), (3, 'pesquisar_divisao'), (4, 'verificar_codigo'),
                        (5, 'dashboard_bi'), (6, 'insights'), (7, 'permissions'), (8, 'permissions_audit'), (9, 'audit')) m(mpos, page)
), kept AS (
  SELECT u.username, m.mpos, m.page FROM users u, menu m
  WHERE m.page = 'home'
     OR (m.page = 'permissions' AND u.is_admin = 1)
     OR (m.page NOT IN ('home', 'permissions') AND (u.is_admin = 1 OR EXISTS (
          SELECT 1 FROM page_grants g WHERE g.page = m.page AND lower(g.username) = lower(u.username))))
)
SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY mpos) AS INTEGER) AS pos, page FROM kept
