SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY value NULLS LAST) AS INTEGER) AS pos, value
FROM (SELECT DISTINCT 'entity_type' AS facet, entity_type AS value FROM audit_log
      UNION SELECT DISTINCT 'action', action FROM audit_log)
