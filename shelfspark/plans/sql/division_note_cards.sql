SELECT trim(division) AS division, count(*) AS total,
       count(*) FILTER (WHERE notes = 'Não localizado') AS missing,
       count(*) - count(*) FILTER (WHERE notes = 'Não localizado') AS remainder,
       round_even(100.0 * count(*) FILTER (WHERE notes = 'Não localizado') / count(*), 1) AS pct_missing
FROM records WHERE division IS NOT NULL AND trim(division) <> ''
GROUP BY 1
