WITH f AS (SELECT event_date, server_id, "timestamp" AS ts, upper(severity) AS sv FROM fact),
res AS (
  SELECT c.event_date, c.ts,
    (SELECT min(n.ts) FROM f n WHERE n.server_id = c.server_id AND n.event_date = c.event_date AND n.ts > c.ts
       AND (n.sv IS NULL OR n.sv <> 'CRITICAL')) AS r
  FROM f c WHERE c.sv = 'CRITICAL' AND c.server_id IS NOT NULL
),
mt AS (SELECT event_date, avg(date_diff('hour', date_trunc('hour', ts), date_trunc('hour', r))) AS mttr_hours
       FROM res WHERE r IS NOT NULL GROUP BY 1),
g AS (
  SELECT event_date, count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL' AND coalesce(cpu_percent, 0) <= 90
      AND coalesce(memory_percent, 0) <= 90 AND coalesce(api_latency_ms, 0) <= 500) AS ok
  FROM fact GROUP BY 1
),
daily AS (SELECT event_date, count(*) AS n FROM fact GROUP BY 1),
t AS (SELECT a.event_date, sum(b.n) * 24 AS hrs FROM daily a JOIN daily b
      ON b.event_date BETWEEN a.event_date - 29 AND a.event_date GROUP BY 1)
SELECT g.event_date, g.critical_incidents, mt.mttr_hours,
  CASE WHEN g.critical_incidents = 0 THEN 1.0 ELSE g.ok / g.critical_incidents END AS sla_pct,
  CASE WHEN t.hrs = 0 THEN 1.0 ELSE (t.hrs - coalesce(mt.mttr_hours, 0) * g.critical_incidents) / t.hrs END AS availability
FROM g LEFT JOIN mt USING (event_date) JOIN t USING (event_date)
