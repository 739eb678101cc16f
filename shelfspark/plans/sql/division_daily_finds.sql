SELECT trim(division) AS division, located_on, count(*) AS found
FROM records
WHERE division IS NOT NULL AND trim(division) <> '' AND located AND located_on >= DATE '2025-06-30'
GROUP BY 1, 2
