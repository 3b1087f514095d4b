WITH k AS (
  SELECT DISTINCT r.region_id FROM region_managers m JOIN regions r ON lower(m.region) = lower(r.region_name)
  WHERE lower(m.principal) = lower('apac-duty@example.net')
)
SELECT incident_id, "timestamp", server_id, region_key, event_type, severity FROM fact WHERE region_key IN (SELECT region_id FROM k)
