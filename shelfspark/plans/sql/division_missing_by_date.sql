SELECT trim(division) AS division, registered_on,
       count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) AS missing
FROM records WHERE division IS NOT NULL AND trim(division) <> '' AND registered_on IS NOT NULL
GROUP BY 1, 2
