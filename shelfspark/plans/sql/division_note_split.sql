SELECT trim(division) AS division,
       count(*) - count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) AS located,
       count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) AS missing
FROM records WHERE division IS NOT NULL AND trim(division) <> ''
GROUP BY 1
