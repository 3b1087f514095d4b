SELECT date_trunc('hour', "timestamp") AS hour_bucket, server_id, server_id AS server_name, region_key,
  r.region_name, r.timezone, count(*) AS event_count, avg(cpu_percent) AS avg_cpu_percent,
  avg(memory_percent) AS avg_memory_percent, avg(api_latency_ms) AS avg_api_latency_ms,
  count(*) FILTER (WHERE severity = 'INFO') AS info_count,
  count(*) FILTER (WHERE severity = 'WARNING') AS warning_count,
  count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count
FROM fact f JOIN regions r ON f.region_key = r.region_id
GROUP BY 1, 2, 3, 4, 5, 6
