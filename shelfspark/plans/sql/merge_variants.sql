WITH v AS (
  SELECT 'division' AS field, division AS stored, notes FROM records
  UNION ALL SELECT 'notation', notation, notes FROM records
), t AS (
  SELECT field, stored, trim(stored) AS spelling, upper(trim(stored)) AS value,
         coalesce(contains(lower(notes), 'não localizado'), false) AS m
  FROM v WHERE trim(stored) <> ''
), k AS (
  SELECT field, value, spelling, row_number() OVER (PARTITION BY field, value ORDER BY count(*) DESC, spelling) AS n
  FROM t GROUP BY field, value, spelling
)
SELECT t.field, t.value, any_value(k.spelling) AS keep, count(DISTINCT stored) AS spellings, count(*) AS records,
       count(*) FILTER (WHERE m) AS missing, round_even(100.0::DOUBLE * count(*) FILTER (WHERE m) / count(*), 2) AS pct_missing
FROM t JOIN k ON k.field = t.field AND k.value = t.value AND k.n = 1
GROUP BY t.field, t.value
