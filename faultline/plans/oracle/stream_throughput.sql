SELECT time_bucket(INTERVAL 5 MINUTE, ingested_at) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, ingested_at) + INTERVAL 5 MINUTE AS window_end, count(*) AS row_count,
  avg(epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6 AS avg_latency_seconds
FROM raw GROUP BY 1, 2
