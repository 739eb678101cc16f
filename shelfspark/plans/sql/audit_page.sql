SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS pos, *
  FROM audit_log
  WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' AND created_at < TIMESTAMP '2026-04-01 00:00:00'
    AND entity_type = 'TENTATIVA' AND created_by ILIKE '%carga%'
    AND (created_by ILIKE '%caixa%' OR action ILIKE '%caixa%' OR entity_type ILIKE '%caixa%' OR details ILIKE '%caixa%'))
WHERE pos > 25 AND pos <= 50
