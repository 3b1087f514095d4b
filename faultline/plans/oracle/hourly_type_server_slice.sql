SELECT event_type, server_id, date_trunc('hour', "timestamp") AS hour_bucket, count(*) AS event_count,
  avg(cpu_percent) AS avg_cpu
FROM raw
WHERE event_type IN ('cpu_spike', 'memory_full') AND server_id IN ('APP-001', 'APP-002')
  AND "timestamp" >= TIMESTAMP '2026-06-30 23:59:59' - INTERVAL 24 HOUR
GROUP BY 1, 2, 3
