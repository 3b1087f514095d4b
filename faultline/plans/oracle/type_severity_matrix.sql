SELECT event_type,
  count(*) FILTER (WHERE upper(severity) = 'INFO') AS info_count,
  count(*) FILTER (WHERE upper(severity) = 'WARNING') AS warning_count,
  count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_count,
  count(*) FILTER (WHERE severity IS NULL OR upper(severity) NOT IN ('INFO', 'WARNING', 'CRITICAL')) AS other_count,
  count(*) AS total_count, avg(cpu_percent) AS avg_cpu_percent, avg(memory_percent) AS avg_memory_percent,
  avg(api_latency_ms) AS avg_api_latency_ms
FROM raw GROUP BY 1
