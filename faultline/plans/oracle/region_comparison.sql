WITH agg AS (
  SELECT region_key, count(DISTINCT server_id) AS s, count(*) AS n,
    count(*) FILTER (WHERE severity = 'CRITICAL') AS c
  FROM fact WHERE region_key IS NOT NULL GROUP BY 1
),
x AS (
  SELECT r.region_id, r.region_name, coalesce(n, 0) AS total_incidents,
    CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE c / n END AS critical_pct, coalesce(s, 0) AS active_servers
  FROM regions r LEFT JOIN agg ON r.region_id = agg.region_key
)
SELECT x.*, avg(total_incidents) OVER () AS avg_total_incidents, avg(critical_pct) OVER () AS avg_critical_pct,
  avg(active_servers) OVER () AS avg_active_servers, total_incidents - avg(total_incidents) OVER () AS total_vs_avg
FROM x
