WITH RECURSIVE first_loads AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY ingested_at) AS load FROM raw) WHERE load = 1
), counted AS (
  SELECT server_id, "timestamp" AS t FROM first_loads
  WHERE upper(severity) = 'CRITICAL' AND server_id IS NOT NULL AND ingested_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 10 MINUTE
), full_windows AS (
  SELECT a.server_id, a.t, count(*) AS n
  FROM (SELECT DISTINCT server_id, t FROM counted) a JOIN counted b
    ON a.server_id = b.server_id AND b.t <= a.t AND b.t > a.t - INTERVAL 10 MINUTE
  GROUP BY ALL HAVING count(*) >= 3
), alerts AS (
  SELECT server_id, min(t) AS t FROM full_windows GROUP BY server_id
  UNION ALL
  SELECT a.server_id, min(f.t) FROM alerts a JOIN full_windows f ON f.server_id = a.server_id AND f.t >= a.t + INTERVAL 30 MINUTE
  GROUP BY a.server_id
)
SELECT server_id, t AS alert_at, n AS incident_count FROM alerts JOIN full_windows USING (server_id, t)
