SELECT date_trunc('hour', "timestamp") AS hour_bucket, region, r.region_name, server_id, server_id AS server_name,
  event_type, severity, count(*) AS incident_count, avg(cpu_percent) AS avg_cpu_percent,
  avg(memory_percent) AS avg_memory_percent, avg(api_latency_ms) AS avg_api_latency_ms
FROM fact f JOIN regions r ON f.region_key = r.region_id
GROUP BY 1, 2, 3, 4, 5, 6, 7
