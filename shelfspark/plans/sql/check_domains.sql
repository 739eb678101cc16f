WITH f AS (
  SELECT source_file,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('fundo/colecao', 'fundo / colecao', 'fundo colecao', 'fundo')), true) AS collection_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('titulo / conteudo', 'titulo/conteudo', 'titulo conteudo', 'titulo')), true) AS title_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('codigo de referencia', 'codigo referencia', 'codigoreferencia', 'cod referencia', 'codreferencia', 'codigo_referencia', 'cod_referencia')), true) AS code_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('notacao')), true) AS notation_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('localizacao fisica', 'localizacao')), true) AS shelf_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('data', 'data registro', 'data do registro')), true) AS registered_on_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('data da localizacao', 'data localizacao')), true) AS located_on_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('localizado')), true) AS located_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('observacoes', 'observacao')), true) AS notes_pos,
         list_position(list_transform(headers, lambda h: regexp_replace(lower(strip_accents(trim(replace(h, chr(160), ' '), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))), '\s+', ' ', 'g') IN ('divisao')), true) AS division_pos
  FROM upload_files
), r AS (SELECT DISTINCT ON (source_file, row_no) * FROM upload_rows),
c AS (
  SELECT r.source_file, r.row_no, r.cells[f.collection_pos] AS collection, r.cells[f.title_pos] AS title, r.cells[f.code_pos] AS code, r.cells[f.notation_pos] AS notation, r.cells[f.shelf_pos] AS shelf, r.cells[f.registered_on_pos] AS registered_on, r.cells[f.located_on_pos] AS located_on, r.cells[f.located_pos] AS located, r.cells[f.notes_pos] AS notes, r.cells[f.division_pos] AS division
  FROM r JOIN f USING (source_file)
  WHERE f.code_pos IS NOT NULL AND f.division_pos IS NOT NULL
), k AS (
  SELECT source_file, row_no, nullif(trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS code, upper(nullif(trim(division, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '')) AS division,
         collection, notation, shelf
  FROM c
),
v AS (SELECT * FROM k WHERE code IS NOT NULL AND division IS NOT NULL),
per AS (
  SELECT source_file, count(*) AS n,
         bool_or(division NOT IN ('DIJUD', 'DIPEX', 'DIDOP', 'DIDOC', 'DIDAS')) AS unknown,
         bool_or(length(collection) > 255 OR length(code) > 255 OR length(notation) > 255 OR length(shelf) > 255
                 OR length(division) > 255) AS too_long
  FROM v GROUP BY source_file
), reasons AS (
  SELECT f.source_file,
         CASE WHEN f.code_pos IS NULL THEN 'no_code_header'
              WHEN f.division_pos IS NULL THEN 'no_division_header'
              WHEN coalesce(per.n, 0) = 0 THEN 'no_valid_row'
              WHEN per.unknown THEN 'unknown_division'
              WHEN per.too_long THEN 'too_long' END AS reason
  FROM f LEFT JOIN per USING (source_file)
)
SELECT source_file, reason IS NULL AS accepted, reason FROM reasons
