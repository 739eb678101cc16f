SELECT count(*) AS total, CAST(ceil(count(*) / 20.0) AS BIGINT) AS pages, 3 < ceil(count(*) / 20.0) AS has_next
FROM case_files WHERE CAST(card_id AS VARCHAR) ILIKE '%5%' AND case_number ILIKE '%/198%'
