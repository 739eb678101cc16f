SELECT trim(division) AS division, count(*) AS total,
       count(*) FILTER (WHERE located) AS located,
       count(*) FILTER (WHERE located IS NOT TRUE) AS missing,
       round_even(100.0 * count(*) FILTER (WHERE located IS NOT TRUE) / count(*), 2) AS pct_missing
FROM records WHERE division IS NOT NULL AND trim(division) <> ''
GROUP BY 1
