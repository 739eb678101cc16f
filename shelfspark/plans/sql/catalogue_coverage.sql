WITH m AS (SELECT count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) AS m, count(*) AS cf FROM case_files),
c AS (SELECT count(*) AS cat FROM legacy_codes)
SELECT 'catalogue' AS population, m AS missing, cat AS total,
       CASE WHEN cat = 0 THEN 0.0 ELSE round_even(100.0 * m / cat, 3) END AS pct FROM m, c
UNION ALL
SELECT 'case_files', m, cf, CASE WHEN cf = 0 THEN 0.0 ELSE round_even(100.0 * m / cf, 2) END FROM m, c
