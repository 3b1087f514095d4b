WITH first_load AS (
  SELECT * FROM raw WHERE ingested_at < TIMESTAMP '2026-06-20 10:30:00'
), counted AS (
  SELECT * FROM first_load
  UNION ALL
  SELECT * FROM raw r WHERE ingested_at >= TIMESTAMP '2026-06-20 10:30:00' AND NOT EXISTS (
    SELECT 1 FROM first_load f WHERE f.incident_id = r.incident_id AND f."timestamp" = r."timestamp")
)
SELECT server_id, date_trunc('hour', "timestamp") AS hour_bucket, count(*) AS event_count,
  avg(cpu_percent) AS avg_cpu_percent, avg(memory_percent) AS avg_memory_percent, avg(api_latency_ms) AS avg_api_latency_ms,
  count(*) FILTER (WHERE severity = 'INFO') AS info_count, count(*) FILTER (WHERE severity = 'WARNING') AS warning_count,
  count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count, server_id AS server_name
FROM counted GROUP BY 1, 2
