SELECT CAST(row_number() OVER (ORDER BY total DESC, division) AS INTEGER) AS rank, division, total, located, missing
FROM (SELECT upper(trim(division)) AS division, count(*) AS total,
             count(*) FILTER (WHERE located) AS located, count(*) FILTER (WHERE located IS NOT TRUE) AS missing
      FROM records WHERE division IS NOT NULL AND trim(division) <> '' GROUP BY 1)
ORDER BY total DESC, division
LIMIT 10
