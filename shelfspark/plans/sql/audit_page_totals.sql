SELECT count(*) AS total, CAST(greatest(ceil(count(*) / 25.0), 1) AS BIGINT) AS pages,
       2 < greatest(ceil(count(*) / 25.0), 1) AS has_next
FROM audit_log
WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' AND created_at < TIMESTAMP '2026-04-01 00:00:00'
  AND entity_type = 'TENTATIVA' AND created_by ILIKE '%carga%'
  AND (created_by ILIKE '%caixa%' OR action ILIKE '%caixa%' OR entity_type ILIKE '%caixa%' OR details ILIKE '%caixa%')
