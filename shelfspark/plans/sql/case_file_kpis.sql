SELECT count(*) AS total,
       count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) AS missing,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) / count(*), 2) END AS pct_missing
FROM case_files
