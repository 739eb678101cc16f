SELECT CAST(row_number() OVER (ORDER BY changed_at DESC, id DESC) AS INTEGER) AS pos, id,
       CASE WHEN starts_with(page, 'DIVISAO:') THEN 'division' ELSE 'page' END AS target_kind,
       CASE WHEN starts_with(page, 'DIVISAO:') THEN substr(page, 9) ELSE page END AS target,
       username, action, changed_by, changed_at
FROM grant_audit
ORDER BY changed_at DESC, id DESC
LIMIT 500
