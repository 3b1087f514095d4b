WITH agg AS (
  SELECT region_key, count(DISTINCT server_id) AS active_servers, count(*) AS total_incidents,
    count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_incidents,
    count(*) FILTER (WHERE severity = 'WARNING') AS warning_incidents,
    count(*) FILTER (WHERE severity = 'INFO') AS info_incidents,
    avg(cpu_percent) AS avg_cpu_percent, avg(memory_percent) AS avg_memory_percent,
    avg(api_latency_ms) AS avg_api_latency_ms, max("timestamp") AS last_incident_at
  FROM fact WHERE region_key IS NOT NULL GROUP BY 1
)
SELECT r.region_id, r.region_name, r.timezone, coalesce(active_servers, 0) AS active_servers,
  coalesce(total_incidents, 0) AS total_incidents, coalesce(critical_incidents, 0) AS critical_incidents,
  coalesce(warning_incidents, 0) AS warning_incidents, coalesce(info_incidents, 0) AS info_incidents,
  avg_cpu_percent, avg_memory_percent, avg_api_latency_ms, last_incident_at
FROM regions r LEFT JOIN agg a ON r.region_id = a.region_key
