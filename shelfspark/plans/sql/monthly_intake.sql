WITH months AS (
  SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(m)
), agg AS (
  SELECT CAST(date_trunc('month', inserted_at) AS DATE) AS month,
         count(*) FILTER (WHERE located) AS located,
         count(*) FILTER (WHERE located IS NOT TRUE) AS missing
  FROM records
  WHERE inserted_at >= TIMESTAMP '2025-07-01 00:00:00' AND inserted_at < TIMESTAMP '2026-07-01 00:00:00'
  GROUP BY 1
)
SELECT months.month, strftime(months.month, '%m/%Y') AS label,
       coalesce(agg.located, 0) AS located, coalesce(agg.missing, 0) AS missing
FROM months LEFT JOIN agg USING (month)
ORDER BY month
