WITH f AS (SELECT f.*, r.region_name FROM fact f JOIN regions r ON f.region_key = r.region_id WHERE server_id IS NOT NULL),
dh AS (SELECT CAST("timestamp" AS DATE) AS d, hour("timestamp") AS h, count(*) AS c FROM fact GROUP BY 1, 2),
base AS (SELECT h, avg(c) AS m, stddev_pop(c) AS sd FROM dh GROUP BY 1),
g AS (
  SELECT server_id, region_name, hour(max("timestamp")) AS lh,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') / count(*) AS c,
    count(*) FILTER (WHERE upper(severity) = 'WARNING') / count(*) AS w,
    count(*) FILTER (WHERE upper(severity) = 'INFO') / count(*) AS i,
    coalesce(avg(cpu_percent), 0) AS cpu, coalesce(avg(memory_percent), 0) AS mem, coalesce(avg(api_latency_ms), 0) AS lat
  FROM f GROUP BY 1, 2
),
cur AS (
  SELECT g.server_id, g.region_name, count(*) AS cc FROM g JOIN f
    ON f.server_id = g.server_id AND f.region_name = g.region_name AND hour(f."timestamp") = g.lh GROUP BY 1, 2
),
an AS (
  SELECT g.server_id, g.region_name,
    CASE WHEN abs(CASE WHEN base.sd = 0 THEN 0 ELSE (cur.cc - base.m) / base.sd END) > 2 THEN 1 ELSE 0 END AS anomaly
  FROM g JOIN cur USING (server_id, region_name) JOIN base ON base.h = g.lh
),
dd AS (SELECT server_id, region_name, event_date, count(*) AS y FROM f GROUP BY 1, 2, 3),
rr AS (SELECT *, row_number() OVER (PARTITION BY server_id, region_name ORDER BY event_date DESC) AS rn FROM dd),
xx AS (SELECT server_id, region_name, y::DOUBLE AS y,
         dense_rank() OVER (PARTITION BY server_id, region_name ORDER BY y)::DOUBLE AS x FROM rr WHERE rn <= 7),
tr AS (SELECT server_id, region_name, CASE WHEN var_pop(x) = 0 THEN 0 ELSE regr_slope(y, x) END AS trend_literal
       FROM xx GROUP BY 1, 2),
up AS (
  SELECT server_id, CASE WHEN date_diff('hour', min(hour_bucket), max(hour_bucket)) = 0 THEN 1.0
    ELSE (date_diff('hour', min(hour_bucket), max(hour_bucket)) - sum(critical_count))
         / date_diff('hour', min(hour_bucket), max(hour_bucket)) END AS uptime_pct
  FROM hourly GROUP BY 1
),
hs AS (
  SELECT server_id, region_name, least(greatest(0.6 * (100 - 50 * c - 30 * w - 10 * i)
    + 0.4 * (100 - 0.15 * cpu - 0.15 * mem - 20 * least(lat / 1000, 1)), 0), 100) AS health_score FROM g
)
SELECT hs.server_id, hs.region_name, hs.health_score, an.anomaly::INT AS anomaly, up.uptime_pct, tr.trend_literal
FROM hs JOIN an USING (server_id, region_name) JOIN tr USING (server_id, region_name)
  LEFT JOIN up ON up.server_id = hs.server_id
WHERE hs.health_score < 70 OR an.anomaly = 1
