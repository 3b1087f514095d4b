WITH scoped AS (SELECT * FROM fact WHERE region_key IN (1, 3) AND event_type IN ('cpu_spike', 'api_latency', 'db_error')),
s AS (SELECT * FROM scoped WHERE event_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-30'),
f AS (SELECT server_id, "timestamp" AS ts, upper(severity) AS sv FROM s),
res AS (
  SELECT c.ts, (SELECT min(n.ts) FROM f n WHERE n.server_id = c.server_id AND n.ts > c.ts
                 AND (n.sv IS NULL OR n.sv <> 'CRITICAL')) AS r
  FROM f c WHERE c.sv = 'CRITICAL' AND c.server_id IS NOT NULL
),
mt AS (SELECT avg(date_diff('hour', date_trunc('hour', ts), date_trunc('hour', r))) AS mttr_hours FROM res WHERE r IS NOT NULL),
h AS (
  SELECT count(*) AS total_incidents, count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents,
    max(event_date) AS d,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') / count(*) AS c,
    count(*) FILTER (WHERE upper(severity) = 'WARNING') / count(*) AS w,
    count(*) FILTER (WHERE upper(severity) = 'INFO') / count(*) AS i,
    coalesce(avg(cpu_percent), 0) AS cpu, coalesce(avg(memory_percent), 0) AS mem, coalesce(avg(api_latency_ms), 0) AS lat
  FROM s
),
t AS (SELECT count(*) * 24 AS hrs FROM scoped, h WHERE scoped.event_date BETWEEN h.d - 29 AND h.d)
SELECT total_incidents, critical_incidents,
  least(greatest(0.6 * (100 - 50 * c - 30 * w - 10 * i)
                 + 0.4 * (100 - 0.15 * cpu - 0.15 * mem - 20 * least(lat / 1000, 1)), 0), 100) AS health_score,
  mt.mttr_hours,
  CASE WHEN t.hrs = 0 THEN 1.0 ELSE (t.hrs - coalesce(mt.mttr_hours, 0) * critical_incidents) / t.hrs END AS availability
FROM h, mt, t
