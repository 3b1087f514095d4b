SELECT event_date,
  (count(DISTINCT server_id) + max(CASE WHEN server_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_servers,
  (count(DISTINCT region_key) + max(CASE WHEN region_key IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_regions,
  (count(DISTINCT event_type) + max(CASE WHEN event_type IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_event_types,
  (SELECT count(*) FROM servers)::BIGINT AS total_servers
FROM fact GROUP BY 1
