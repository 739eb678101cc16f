SELECT upper(trim(division)) AS division, count(*) AS total,
       replace(format('{:,}', count(*)), ',', '.') AS total_br
FROM records WHERE division IS NOT NULL AND trim(division) <> ''
GROUP BY 1
