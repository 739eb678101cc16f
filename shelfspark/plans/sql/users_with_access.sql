SELECT u.username, (u.is_admin = 1 OR EXISTS (SELECT 1 FROM page_grants g WHERE lower(g.username) = lower(u.username))) AS has_access
FROM users u
