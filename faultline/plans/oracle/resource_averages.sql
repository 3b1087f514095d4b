SELECT event_type, avg(cpu_percent) AS avg_cpu, avg(memory_percent) AS avg_memory,
  avg(api_latency_ms) AS avg_api_latency
FROM raw GROUP BY 1
