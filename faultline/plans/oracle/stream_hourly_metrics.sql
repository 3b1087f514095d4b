SELECT server_id, hour_bucket, event_count, avg_cpu_percent, avg_memory_percent, avg_api_latency_ms, info_count,
  warning_count, critical_count
FROM hourly
