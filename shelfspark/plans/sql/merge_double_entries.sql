WITH k AS (
  SELECT *, CASE WHEN trim(code) != '' THEN upper(trim(code)) ELSE chr(0) || id END AS k FROM records
), t AS (
  SELECT record_id, count(DISTINCT id) AS n FROM attempts GROUP BY record_id
), m AS (
  SELECT max(k.id) AS id, count(*) AS entries, k.k,
         arg_max_null(code, id) AS code, CASE WHEN bool_or(located) THEN true ELSE arg_max_null(located, id) END AS located,
         coalesce(arg_max(collection, id) FILTER (WHERE trim(collection) != ''), arg_max_null(collection, id)) AS collection,
         coalesce(arg_max(title, id) FILTER (WHERE trim(title) != ''), arg_max_null(title, id)) AS title,
         coalesce(arg_max(notation, id) FILTER (WHERE trim(notation) != ''), arg_max_null(notation, id)) AS notation,
         coalesce(arg_max(shelf, id) FILTER (WHERE trim(shelf) != ''), arg_max_null(shelf, id)) AS shelf,
         coalesce(arg_max(registered_on, id) FILTER (WHERE registered_on IS NOT NULL), arg_max_null(registered_on, id)) AS registered_on,
         coalesce(arg_max(located_on, id) FILTER (WHERE located_on IS NOT NULL), arg_max_null(located_on, id)) AS located_on,
         coalesce(arg_max(notes, id) FILTER (WHERE trim(notes) != ''), arg_max_null(notes, id)) AS notes,
         coalesce(arg_max(division, id) FILTER (WHERE trim(division) != ''), arg_max_null(division, id)) AS division,
         coalesce(arg_max(inserted_by, id) FILTER (WHERE trim(inserted_by) != ''), arg_max_null(inserted_by, id)) AS inserted_by,
         coalesce(arg_max(inserted_at, id) FILTER (WHERE inserted_at IS NOT NULL), arg_max_null(inserted_at, id)) AS inserted_at,
         coalesce(arg_max(updated_by, id) FILTER (WHERE trim(updated_by) != ''), arg_max_null(updated_by, id)) AS updated_by,
         coalesce(arg_max(updated_at, id) FILTER (WHERE updated_at IS NOT NULL), arg_max_null(updated_at, id)) AS updated_at,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS attempts
  FROM k LEFT JOIN t ON t.record_id = k.id GROUP BY k.k
)
SELECT * REPLACE (CASE WHEN entries > 1 THEN k ELSE code END AS code) FROM m
