SELECT date_trunc('hour', "timestamp") AS hour_bucket, r.region_name, count(*) AS event_count,
  avg(cpu_percent) AS avg_cpu_percent, avg(memory_percent) AS avg_memory_percent, avg(api_latency_ms) AS avg_api_latency_ms
FROM fact JOIN regions r ON region_key = r.region_id GROUP BY 1, 2
