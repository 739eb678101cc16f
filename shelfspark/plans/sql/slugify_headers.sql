SELECT f.source_file, CAST(h.pos AS INTEGER) AS pos, h.header,
       regexp_replace(regexp_replace(lower(strip_accents(replace(replace(replace(h.header, chr(160), ' '), 'º', 'o'), 'ª', 'a'))), '[ /-]', '_', 'g'), '[^[:alnum:]_]', '', 'g') AS slug
FROM upload_files f, LATERAL (SELECT unnest(f.headers) AS header, generate_subscripts(f.headers, 1) AS pos) h
