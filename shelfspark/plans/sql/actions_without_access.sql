WITH l AS (
  SELECT id, created_by, created_at, CASE
    WHEN action IN ('UPLOAD_PLANILHA', 'INSERIR_OU_ATUALIZAR_MANUAL') THEN 'inserir_dados'
    WHEN action IN ('EDITAR_REGISTRO', 'REGISTRAR_TENTATIVA') THEN 'editar_registro'
    WHEN action IN ('CONCEDER_PERMISSAO', 'REMOVER_PERMISSAO') THEN 'permissions' END AS page
  FROM audit_log
), g AS (
  SELECT l.id, a.username, max_by(a.action, (a.changed_at, a.id)) IN ('CONCEDIDO', 'GRANT') AS held,
         bool_or(a.action IN ('CONCEDIDO', 'GRANT')) AS given
  FROM l JOIN grant_audit a ON lower(a.username) = lower(l.created_by) AND a.page = l.page AND a.changed_at <= l.created_at
  WHERE a.action IN ('CONCEDIDO', 'GRANT', 'REMOVIDO', 'REMOVE') GROUP BY l.id, a.username
), h AS (
  SELECT id, bool_or(held) AS held, bool_or(given) AS given FROM g GROUP BY id
), u AS (
  SELECT lower(username) AS name, bool_or(is_admin = 1) AS admin FROM users GROUP BY lower(username)
)
SELECT l.id, created_by, created_at, page,
       CASE WHEN u.name IS NULL THEN 'unknown_user' WHEN page = 'permissions' THEN 'not_admin'
            WHEN given THEN 'revoked' ELSE 'never_granted' END AS reason
FROM l LEFT JOIN u ON u.name = lower(l.created_by) LEFT JOIN h ON h.id = l.id
WHERE page IS NOT NULL AND NOT coalesce(admin, false) AND (page = 'permissions' OR NOT coalesce(held, false))
