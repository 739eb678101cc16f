WITH v AS (SELECT DISTINCT division FROM records WHERE division IS NOT NULL AND trim(division) <> ''),
f AS (
  SELECT DISTINCT 'raw' AS mode, division FROM v
  UNION SELECT DISTINCT 'trimmed', trim(division) FROM v
  UNION SELECT DISTINCT 'upper_trimmed', upper(trim(division)) FROM v
)
SELECT mode, CAST(row_number() OVER (PARTITION BY mode ORDER BY division) AS INTEGER) AS pos, division FROM f
