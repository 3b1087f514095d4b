WITH agg AS (
  SELECT server_id, count(*) AS n,
    count(*) FILTER (WHERE severity = 'CRITICAL') AS c, count(*) FILTER (WHERE severity = 'WARNING') AS w,
    count(*) FILTER (WHERE severity = 'INFO') AS i, avg(cpu_percent) AS cpu, avg(memory_percent) AS mem,
    avg(api_latency_ms) AS lat, max("timestamp") AS last_ts
  FROM fact WHERE server_id IS NOT NULL GROUP BY 1
)
SELECT s.server_id, s.server_name, s.first_seen_at, s.last_seen_at,
  coalesce(a.n, 0) AS total_incidents, coalesce(a.c, 0) AS critical_incidents,
  coalesce(a.w, 0) AS warning_incidents, coalesce(a.i, 0) AS info_incidents,
  a.cpu AS avg_cpu_percent, a.mem AS avg_memory_percent, a.lat AS avg_api_latency_ms,
  a.last_ts AS last_incident_at,
  date_diff('hour', date_trunc('hour', s.last_seen_at), date_trunc('hour', TIMESTAMP '2026-06-30 23:59:59'))
    AS hours_since_last_seen
FROM servers s LEFT JOIN agg a ON s.server_id = a.server_id
