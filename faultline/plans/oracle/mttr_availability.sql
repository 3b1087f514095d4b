WITH f AS (SELECT region_key, server_id, "timestamp" AS ts, upper(severity) AS s FROM fact),
crit AS (SELECT * FROM f WHERE s = 'CRITICAL' AND server_id IS NOT NULL),
res AS (
  SELECT c.region_key, c.ts,
    (SELECT min(n.ts) FROM f n WHERE n.server_id = c.server_id
       AND n.region_key IS NOT DISTINCT FROM c.region_key AND n.ts > c.ts
       AND (n.s IS NULL OR n.s <> 'CRITICAL')) AS r
  FROM crit c
),
m AS (
  SELECT region_key, count(*) AS resolved_incidents,
    avg(date_diff('hour', date_trunc('hour', ts), date_trunc('hour', r))) AS mttr_hours
  FROM res WHERE r IS NOT NULL GROUP BY 1
),
g AS (
  SELECT region_key, count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents,
    count(DISTINCT server_id) AS servers, max(event_date) AS d
  FROM fact GROUP BY 1
),
r30 AS (
  SELECT g.region_key, count(*) AS rolling_30_days
  FROM fact f JOIN g ON f.region_key IS NOT DISTINCT FROM g.region_key
  WHERE f.event_date BETWEEN g.d - 29 AND g.d GROUP BY 1
)
SELECT g.region_key, g.critical_incidents, coalesce(m.resolved_incidents, 0) AS resolved_incidents, m.mttr_hours,
  CASE WHEN r30.rolling_30_days * 24 = 0 THEN 1.0
       ELSE (r30.rolling_30_days * 24 - coalesce(m.mttr_hours, 0) * g.critical_incidents) / (r30.rolling_30_days * 24) END
    AS availability,
  CASE WHEN g.servers * 720 = 0 THEN 1.0
       ELSE (g.servers * 720 - coalesce(m.mttr_hours, 0) * g.critical_incidents) / (g.servers * 720) END
    AS availability_720h
FROM g LEFT JOIN m ON g.region_key IS NOT DISTINCT FROM m.region_key
  LEFT JOIN r30 ON g.region_key IS NOT DISTINCT FROM r30.region_key
