WITH a AS (
  SELECT server_id, count(*) FILTER (WHERE upper(severity) = 'CRITICAL') / count(*) AS c,
    coalesce(avg(cpu_percent), 0) AS cpu, coalesce(avg(memory_percent), 0) AS mem, coalesce(avg(api_latency_ms), 0) AS lat
  FROM raw WHERE server_id IS NOT NULL GROUP BY 1
),
h AS (SELECT server_id, 0.5 * (1 - c) + 0.2 * (1 - cpu / 100) + 0.2 * (1 - mem / 100) + 0.1 * (1 - lat / 1000) AS health_index FROM a)
SELECT CAST(row_number() OVER (ORDER BY round(health_index, 9) DESC, server_id) AS INTEGER) AS rank, server_id, health_index
FROM h ORDER BY rank LIMIT 10
