SELECT count(DISTINCT trim(division)) AS divisions
FROM records
WHERE division IS NOT NULL AND trim(division) <> ''
