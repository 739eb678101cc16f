SELECT count(*) AS total,
       count(*) FILTER (WHERE located) AS located,
       count(*) FILTER (WHERE located IS NOT TRUE) AS missing,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE round_even(100.0 * count(*) FILTER (WHERE located IS NOT TRUE) / count(*), 2) END AS pct_missing
FROM records
