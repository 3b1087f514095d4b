SELECT incident_id, "timestamp" AS incident_timestamp, event_date, CAST(hour("timestamp") AS INTEGER) AS incident_hour,
  server_id, server_id AS server_name, region_key, r.region_name, r.timezone, event_type, severity,
  cpu_percent, memory_percent, api_latency_ms, cpu_spike_count, memory_spike_count, api_latency_count,
  auth_failure_count, metadata, ingested_at
FROM fact f JOIN regions r ON f.region_key = r.region_id
