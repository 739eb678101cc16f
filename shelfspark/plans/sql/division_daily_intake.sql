SELECT trim(division) AS division, CAST(inserted_at AS DATE) AS day,
       count(*) FILTER (WHERE located) AS located, count(*) FILTER (WHERE located IS NOT TRUE) AS missing
FROM records
WHERE division IS NOT NULL AND trim(division) <> '' AND inserted_at >= TIMESTAMP '2025-06-30 00:00:00'
GROUP BY 1, 2
