WITH l AS (
  SELECT id, entity_id, entity_type, action, created_at, CASE WHEN json_valid(details) THEN details END AS j
  FROM audit_log WHERE entity_id IS NOT NULL
), e AS (
  SELECT DISTINCT ON (entity_id) entity_id, id, created_at, j ->> '$.codigo_referencia' AS code, j ->> '$.divisao' AS division,
         coalesce(CAST(j -> '$.localizado' AS VARCHAR) = 'true', false) AS located
  FROM l WHERE entity_type = 'REGISTRO' AND action IN ('EDITAR_REGISTRO', 'INSERIR_OU_ATUALIZAR_MANUAL')
    AND list_has_all(json_keys(j), ['divisao', 'codigo_referencia', 'localizado'])
  ORDER BY entity_id, created_at DESC, id DESC
), f AS (
  SELECT e.*, located OR EXISTS (
    SELECT 1 FROM l WHERE l.entity_id = e.entity_id AND l.action = 'REGISTRAR_TENTATIVA' AND l.j ->> '$.status' = 'ENCONTRADO'
      AND (l.created_at > e.created_at OR l.created_at = e.created_at AND l.id > e.id)) AS flag
  FROM e
)
SELECT f.entity_id AS record_id, f.id AS log_id, r.id IS NOT NULL AS in_catalogue,
       CASE WHEN r.id IS NOT NULL THEN trim(coalesce(r.code, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> trim(coalesce(f.code, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) END AS code_differs,
       CASE WHEN r.id IS NOT NULL THEN upper(trim(coalesce(r.division, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) <> upper(trim(coalesce(f.division, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) END AS division_differs,
       CASE WHEN r.id IS NOT NULL THEN coalesce(r.located, false) <> f.flag END AS located_differs
FROM f LEFT JOIN records r ON r.id = f.entity_id
