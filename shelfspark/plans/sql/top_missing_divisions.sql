SELECT CAST(row_number() OVER (ORDER BY missing DESC, division_raw) AS INTEGER) AS rank, division_raw, trim(division_raw) AS division, missing
FROM (SELECT division AS division_raw, count(*) AS missing FROM records
      WHERE contains(lower(notes), 'não localizado') AND division IS NOT NULL AND trim(division) <> ''
      GROUP BY division)
ORDER BY missing DESC, division_raw
LIMIT 10
