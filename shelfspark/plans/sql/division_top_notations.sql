SELECT division, CAST(rank AS INTEGER) AS rank, notation, total FROM (
  SELECT division, notation, total, row_number() OVER (PARTITION BY division ORDER BY total DESC, notation) AS rank
  FROM (SELECT trim(division) AS division,
               CASE WHEN notation IS NULL OR notation = '' THEN 'Sem notação' ELSE notation END AS notation,
               count(*) AS total
        FROM records WHERE division IS NOT NULL AND trim(division) <> '' GROUP BY 1, 2))
WHERE rank <= 10
