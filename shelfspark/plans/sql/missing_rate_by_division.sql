SELECT division AS division_raw, trim(division) AS division,
       count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) AS missing,
       count(*) AS total,
       round_even(100.0 * count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) / count(*), 2) AS pct_missing
FROM records
WHERE division IS NOT NULL AND trim(division) <> ''
GROUP BY division
