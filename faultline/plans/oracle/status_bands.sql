WITH a AS (
  SELECT server_id,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') / count(*) AS c,
    count(*) FILTER (WHERE upper(severity) = 'WARNING') / count(*) AS w,
    count(*) FILTER (WHERE upper(severity) = 'INFO') / count(*) AS i,
    avg(cpu_percent) AS acpu, avg(memory_percent) AS amem, avg(api_latency_ms) AS alat,
    count(*) FILTER (WHERE severity = 'CRITICAL') AS crit
  FROM fact WHERE server_id IS NOT NULL GROUP BY 1
),
hs AS (
  SELECT *, least(greatest(0.6 * (100 - 50 * c - 30 * w - 10 * i)
     + 0.4 * (100 - 0.15 * coalesce(acpu, 0) - 0.15 * coalesce(amem, 0) - 20 * least(coalesce(alat, 0) / 1000, 1)), 0), 100) AS hscore
  FROM a
),
up AS (
  SELECT server_id, CASE WHEN date_diff('hour', min(hour_bucket), max(hour_bucket)) = 0 THEN 1.0
    ELSE (date_diff('hour', min(hour_bucket), max(hour_bucket)) - sum(critical_count))
         / date_diff('hour', min(hour_bucket), max(hour_bucket)) END AS u
  FROM hourly GROUP BY 1
)
SELECT hs.server_id,
  CASE WHEN hscore >= 90 THEN 'good' WHEN hscore >= 70 THEN 'warn' ELSE 'bad' END AS health_band,
  CASE WHEN u IS NULL THEN NULL WHEN u >= 0.999 THEN 'good' WHEN u >= 0.995 THEN 'warn' ELSE 'bad' END AS uptime_band,
  CASE WHEN crit = 0 THEN 'good' WHEN crit <= 2 THEN 'warn' ELSE 'bad' END AS critical_band,
  CASE WHEN acpu IS NULL THEN NULL WHEN acpu < 50 THEN 'low' WHEN acpu < 75 THEN 'moderate' WHEN acpu < 90 THEN 'high' ELSE 'critical' END AS cpu_band,
  CASE WHEN amem IS NULL THEN NULL WHEN amem < 50 THEN 'low' WHEN amem < 75 THEN 'moderate' WHEN amem < 90 THEN 'high' ELSE 'critical' END AS memory_band,
  CASE WHEN alat IS NULL THEN NULL WHEN alat < 200 THEN 'low' WHEN alat < 500 THEN 'moderate' WHEN alat < 1000 THEN 'high' ELSE 'critical' END AS latency_band
FROM hs LEFT JOIN up ON hs.server_id = up.server_id
