SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id, "timestamp" ORDER BY ingested_at) AS rn FROM raw
) WHERE rn = 1
