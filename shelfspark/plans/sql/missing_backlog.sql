WITH f AS (
  SELECT record_id, CAST(min(created_at) AS DATE) AS found_on FROM attempts
  WHERE upper(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) = 'ENCONTRADO' GROUP BY record_id
), r AS (
  SELECT upper(trim(division)) AS division, CAST(inserted_at AS DATE) AS entered_on,
         CASE WHEN located THEN coalesce(located_on, found_on, DATE '0001-01-01') ELSE DATE '9999-12-31' END AS found_on
  FROM records LEFT JOIN f ON f.record_id = records.id WHERE trim(division) != ''
), m AS (
  SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
), x AS (
  SELECT month, division, entered_on IS NULL OR entered_on <= last_day(month) AS there, found_on > last_day(month) AS lacking FROM r, m
)
SELECT month, division, count(*) FILTER (WHERE there) AS records, count(*) FILTER (WHERE there AND lacking) AS missing
FROM x GROUP BY month, division
