WITH a AS (
  SELECT region_key, count(*) AS total_incidents,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents,
    count(*) FILTER (WHERE upper(severity) = 'WARNING') AS warning_incidents,
    count(*) FILTER (WHERE upper(severity) = 'INFO') AS info_incidents
  FROM fact GROUP BY 1
), t AS (SELECT count(*) AS n FROM fact)
SELECT region_key, total_incidents, critical_incidents, warning_incidents, info_incidents,
  CASE WHEN t.n = 0 THEN 0 ELSE total_incidents / t.n END AS incident_share,
  CASE WHEN total_incidents = 0 THEN 0 ELSE critical_incidents / total_incidents END AS critical_pct,
  CASE WHEN total_incidents = 0 THEN 0 ELSE warning_incidents / total_incidents END AS warning_pct,
  CASE WHEN total_incidents = 0 THEN 0 ELSE info_incidents / total_incidents END AS info_pct,
  CASE WHEN total_incidents = 0 THEN 0 ELSE (critical_incidents + warning_incidents) / total_incidents END AS failure_rate
FROM a, t
