SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY card_id) AS BIGINT) AS row_num, *
  FROM case_files WHERE CAST(card_id AS VARCHAR) ILIKE '%5%' AND case_number ILIKE '%/198%')
WHERE row_num > 40 AND row_num <= 60
