SELECT region_key, count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents,
  count(*) FILTER (WHERE upper(severity) = 'CRITICAL' AND coalesce(cpu_percent, 0) <= 90
    AND coalesce(memory_percent, 0) <= 90 AND coalesce(api_latency_ms, 0) <= 500) AS compliant_incidents,
  CASE WHEN count(*) FILTER (WHERE upper(severity) = 'CRITICAL') = 0 THEN 1.0
    ELSE count(*) FILTER (WHERE upper(severity) = 'CRITICAL' AND coalesce(cpu_percent, 0) <= 90
      AND coalesce(memory_percent, 0) <= 90 AND coalesce(api_latency_ms, 0) <= 500)
      / count(*) FILTER (WHERE upper(severity) = 'CRITICAL') END AS sla_pct
FROM fact GROUP BY 1
