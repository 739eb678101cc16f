SELECT count(*) AS total,
       count(*) FILTER (WHERE upper(trim(published)) IN ('SIM', 'S')) AS published,
       count(*) FILTER (WHERE upper(trim(published)) IN ('NÃO', 'NAO', 'N')) AS unpublished,
       count(*) - count(*) FILTER (WHERE upper(trim(published)) IN ('SIM', 'S', 'NÃO', 'NAO', 'N')) AS unknown,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count(*) FILTER (WHERE upper(trim(published)) IN ('SIM', 'S')) / count(*), 2) END AS pct_published,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count(*) FILTER (WHERE upper(trim(published)) IN ('NÃO', 'NAO', 'N')) / count(*), 2) END AS pct_unpublished
FROM legacy_codes
