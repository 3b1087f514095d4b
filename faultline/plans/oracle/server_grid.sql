WITH agg AS (
  SELECT server_id, count(*) AS n, count(*) FILTER (WHERE severity = 'CRITICAL') AS c,
    count(*) FILTER (WHERE severity = 'WARNING') AS w, count(*) FILTER (WHERE severity = 'INFO') AS i,
    avg(cpu_percent) AS cpu, avg(memory_percent) AS mem, avg(api_latency_ms) AS lat
  FROM fact WHERE server_id IS NOT NULL GROUP BY 1
),
up AS (
  SELECT server_id, date_diff('hour', min(hour_bucket), max(hour_bucket)) AS h, sum(critical_count) AS cs
  FROM hourly GROUP BY 1
)
SELECT s.server_id, CASE WHEN up.h = 0 THEN 1.0 ELSE (up.h - up.cs) / up.h END AS uptime_pct,
  coalesce(a.n, 0) AS total_incidents, coalesce(a.c, 0) AS critical_incidents, coalesce(a.w, 0) AS warning_incidents,
  coalesce(a.i, 0) AS info_incidents, a.cpu AS avg_cpu_percent, a.mem AS avg_memory_percent,
  a.lat AS avg_api_latency_ms, s.last_seen_at
FROM servers s LEFT JOIN agg a ON s.server_id = a.server_id
  LEFT JOIN up ON s.server_id IS NOT DISTINCT FROM up.server_id
