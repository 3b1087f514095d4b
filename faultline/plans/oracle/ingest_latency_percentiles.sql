WITH l AS (SELECT date_trunc('hour', ingested_at) AS load_hour, epoch_us(ingested_at - "timestamp") / 1e6 AS s FROM raw)
SELECT load_hour, count(*) AS row_count, quantile_cont(s, 0.5) AS p50_seconds, quantile_cont(s, 0.95) AS p95_seconds,
  quantile_cont(s, 0.99) AS p99_seconds
FROM l GROUP BY 1
