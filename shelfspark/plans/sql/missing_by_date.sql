SELECT registered_on, count(*) FILTER (WHERE contains(lower(notes), 'não localizado')) AS missing
FROM records
WHERE registered_on IS NOT NULL
GROUP BY registered_on
