SELECT incident_id, "timestamp", region_key, r.timezone,
  CASE WHEN r.timezone IS NULL THEN NULL ELSE timezone(r.timezone, timezone('UTC', "timestamp")) END AS local_timestamp,
  CAST(CASE WHEN r.timezone IS NULL THEN NULL ELSE timezone(r.timezone, timezone('UTC', "timestamp")) END AS DATE) AS local_date
FROM enriched LEFT JOIN regions r ON region_key = r.region_id
