SELECT c.incident_id AS cpu_incident_id, l.incident_id AS latency_incident_id, c.server_id AS cpu_server_id,
  l.server_id AS latency_server_id, c."timestamp" AS cpu_timestamp, l."timestamp" AS latency_timestamp,
  CAST(date_diff('second', c."timestamp", l."timestamp") AS BIGINT) AS lag_seconds
FROM dedup c JOIN dedup l ON l.server_id = 'API' || substr(c.server_id, 4)
WHERE c.event_type = 'cpu_spike' AND starts_with(c.server_id, 'APP-') AND l.event_type = 'api_latency'
  AND l."timestamp" BETWEEN c."timestamp" + INTERVAL 5 SECOND AND c."timestamp" + INTERVAL 90 SECOND
