SELECT incident_id, "timestamp", server_id, region, event_type, severity, cpu_percent, memory_percent,
  api_latency_ms, metadata, ingested_at, region_key, event_date, cpu_spike_count, memory_spike_count,
  api_latency_count, auth_failure_count
FROM fact
