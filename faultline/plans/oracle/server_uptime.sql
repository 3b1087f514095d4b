WITH a AS (
  SELECT server_id, date_diff('hour', min(hour_bucket), max(hour_bucket)) AS h, sum(critical_count) AS c
  FROM hourly GROUP BY 1
)
SELECT server_id, h::BIGINT AS observed_hours, c::BIGINT AS critical_hours_sum,
  CASE WHEN h = 0 THEN 1.0 ELSE (h - c) / h END AS uptime_pct
FROM a
