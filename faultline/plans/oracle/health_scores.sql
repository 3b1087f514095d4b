WITH a AS (
  SELECT region_key, count(*) AS n,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') / count(*) AS c,
    count(*) FILTER (WHERE upper(severity) = 'WARNING') / count(*) AS w,
    count(*) FILTER (WHERE upper(severity) = 'INFO') / count(*) AS i,
    coalesce(avg(cpu_percent), 0) AS cpu, coalesce(avg(memory_percent), 0) AS mem,
    coalesce(avg(api_latency_ms), 0) AS lat
  FROM fact GROUP BY 1
)
SELECT region_key,
  least(greatest(0.6 * (100 - 50 * c - 30 * w - 10 * i)
                 + 0.4 * (100 - 0.15 * cpu - 0.15 * mem - 20 * least(lat / 1000, 1)), 0), 100) AS health_score,
  least(greatest(0.6 * (100 - 50 * c - 30 * w)
                 + 0.4 * (100 - 0.2 * cpu - 0.2 * mem - 10 * least(lat / 1000, 1)), 0), 100) AS region_health_score,
  0.5 * (1 - c) + 0.2 * (1 - cpu / 100) + 0.2 * (1 - mem / 100) + 0.1 * (1 - lat / 1000) AS health_index
FROM a
