SELECT upper(trim(code)) AS norm_code, count(*) AS records,
       list_sort(list(id)) AS ids, list_sort(list(DISTINCT code)) AS variants
FROM records WHERE code IS NOT NULL AND trim(code) <> ''
GROUP BY 1 HAVING count(*) >= 2
