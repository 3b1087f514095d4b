WITH g AS (SELECT region_key, max(event_date) AS d FROM fact GROUP BY 1)
SELECT g.region_key, g.d AS latest_date,
  count(*) FILTER (WHERE f.event_date = g.d) AS daily_incidents,
  count(*) FILTER (WHERE date_trunc('week', f.event_date) = date_trunc('week', g.d)) AS weekly_incidents,
  count(*) FILTER (WHERE date_trunc('month', f.event_date) = date_trunc('month', g.d)) AS monthly_incidents,
  count(*) FILTER (WHERE f.event_date BETWEEN g.d - 6 AND g.d) AS rolling_7_days,
  count(*) FILTER (WHERE f.event_date BETWEEN g.d - 29 AND g.d) AS rolling_30_days,
  count(*) FILTER (WHERE f.event_date = DATE '2026-06-30') AS incidents_today,
  count(*) FILTER (WHERE f.event_date >= DATE '2026-06-29') AS last_24_hours
FROM fact f JOIN g ON f.region_key IS NOT DISTINCT FROM g.region_key
GROUP BY g.region_key, g.d
