WITH a AS (
  SELECT r.region_name, server_id, event_type, count(*) AS incident_count,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') / count(*) AS c,
    count(*) FILTER (WHERE upper(severity) = 'WARNING') / count(*) AS w,
    count(*) FILTER (WHERE upper(severity) = 'INFO') / count(*) AS i,
    coalesce(avg(cpu_percent), 0) AS cpu, coalesce(avg(memory_percent), 0) AS mem, coalesce(avg(api_latency_ms), 0) AS lat
  FROM fact JOIN regions r ON region_key = r.region_id WHERE server_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, region_name ASC NULLS LAST, server_id ASC NULLS LAST,
  event_type ASC NULLS LAST) AS INTEGER) AS rank, region_name, server_id, event_type, incident_count, critical_incidents,
  least(greatest(0.6 * (100 - 50 * c - 30 * w - 10 * i)
                 + 0.4 * (100 - 0.15 * cpu - 0.15 * mem - 20 * least(lat / 1000, 1)), 0), 100) AS health_score
FROM a ORDER BY rank LIMIT 50
