SELECT server_id, avg(avg_cpu_percent) AS hourly_avg_cpu, avg(avg_memory_percent) AS hourly_avg_memory,
  avg(avg_api_latency_ms) AS hourly_avg_api_latency, sum(event_count)::BIGINT AS hourly_event_count
FROM hourly GROUP BY 1
