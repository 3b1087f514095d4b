SELECT server_id, count(*) AS incident_count, avg(api_latency_ms) AS avg_api_latency_ms FROM raw
WHERE "timestamp" >= TIMESTAMP '2026-06-30 23:59:59' - INTERVAL 24 HOUR GROUP BY 1
