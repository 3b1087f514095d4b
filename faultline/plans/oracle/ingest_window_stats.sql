SELECT count(*) AS row_count, avg(epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6 AS avg_latency_seconds
FROM landed_incidents WHERE ingested_at >= TIMESTAMP '2026-06-30 12:00:00' - INTERVAL 5 MINUTE
