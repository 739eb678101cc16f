SELECT DISTINCT ON (id) id,
       CASE WHEN status = 'ENCONTRADO' THEN 'Encontrado' WHEN status = 'NAO_ENCONTRADO' THEN 'Não encontrado' ELSE 'Procurando' END AS label,
       CASE WHEN length(coalesce(note, '')) > 80 THEN substr(note, 1, 80) || '...' ELSE coalesce(note, '') END AS summary
FROM attempts
