SELECT * FROM case_files
WHERE CAST(card_id AS VARCHAR) ILIKE '%5%' AND case_number ILIKE '%/198%'
