SELECT server_id, position::INT AS position, incident_id, incident_timestamp, event_type, severity FROM (
  SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY "timestamp" DESC, incident_id) AS position,
    incident_id, "timestamp" AS incident_timestamp, event_type, severity
  FROM dedup WHERE server_id IS NOT NULL
) WHERE position <= 10
