SELECT id,
       coalesce(strftime(registered_on, '%d/%m/%Y'), '') AS registered_br,
       coalesce(strftime(located_on, '%d/%m/%Y'), '') AS located_br,
       coalesce(strftime(inserted_at, '%d/%m/%Y %H:%M'), '') AS inserted_br,
       coalesce(strftime(updated_at, '%d/%m/%Y %H:%M'), '') AS updated_br
FROM records
