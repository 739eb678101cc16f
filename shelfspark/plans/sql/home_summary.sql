SELECT count(*) AS total,
       count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) AS note_missing,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) / count(*), 2) END AS pct_note_missing,
       count(*) FILTER (WHERE located) AS located,
       count(*) FILTER (WHERE located IS NOT TRUE) AS flag_missing,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count(*) FILTER (WHERE located IS NOT TRUE) / count(*), 2) END AS pct_flag_missing,
       count(DISTINCT CASE WHEN trim(division) <> '' THEN trim(division) END) AS divisions
FROM records
