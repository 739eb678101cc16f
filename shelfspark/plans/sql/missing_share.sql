WITH m AS (SELECT upper(trim(division)) AS d FROM records WHERE contains(lower(notes), 'não localizado')),
all_m AS (SELECT count(*) AS n FROM m),
per AS (
  SELECT x.division, (SELECT count(*) FROM m WHERE m.d = x.division) AS missing
  FROM (VALUES ('DIJUD'), ('DIPEX'), ('DIDAS')) x(division)
), rows AS (
  SELECT division, missing FROM per
  UNION ALL SELECT 'subtotal', sum(missing) FROM per
)
SELECT division, CAST(missing AS BIGINT) AS missing,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even(100.0 * missing / n, 1) END AS pct
FROM rows, all_m
