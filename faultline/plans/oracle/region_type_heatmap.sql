WITH f AS (SELECT r.region_name, event_type, severity, cpu_percent, memory_percent, api_latency_ms
           FROM fact JOIN regions r ON region_key = r.region_id),
a AS (
  SELECT region_name, event_type, GROUPING(region_name) AS gr, GROUPING(event_type) AS gt, count(*) AS n,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS crit,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') / count(*) AS c,
    count(*) FILTER (WHERE upper(severity) = 'WARNING') / count(*) AS w,
    count(*) FILTER (WHERE upper(severity) = 'INFO') / count(*) AS i,
    coalesce(avg(cpu_percent), 0) AS cpu, coalesce(avg(memory_percent), 0) AS mem, coalesce(avg(api_latency_ms), 0) AS lat
  FROM f GROUP BY CUBE (region_name, event_type)
)
SELECT region_name, event_type, gr = 1 AS is_region_total, gt = 1 AS is_type_total, n AS total_incidents,
  crit AS critical_incidents,
  least(greatest(0.6 * (100 - 50 * c - 30 * w - 10 * i)
                 + 0.4 * (100 - 0.15 * cpu - 0.15 * mem - 20 * least(lat / 1000, 1)), 0), 100) AS health_score
FROM a
